"""clicktrail: marketing-message and online-shop analytics on Spark.

The package turns raw message, campaign, shop-event, first-purchase and
friendship records into normalised tables, audits them, reshapes them into
nested documents and a property graph, and reports campaign conversion,
audience reach and per-client top products.  Every job is a DataFrame
transformation, so Catalyst plans it and Spark runs it at cluster scale.

Layout:

* ``functions``  column expressions (time parsing, id decoding, prices, flags)
* ``operators``  reusable DataFrame operators (dedup, lookups, top-k, merges)
* ``sources``    readers and writers (raw tables, CSV, JSON, table loads)
* ``plans``      the jobs: normalisation, documents, graph, analytics, audits
* ``streaming``  incremental versions built on Structured Streaming
* ``runs``       one function per job taking ``(spark, input_dir)``
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
