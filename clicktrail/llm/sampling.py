"""Bounded samples of rows to fit small models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, stratum: str, per_stratum: int) -> DataFrame:
    """About ``per_stratum`` rows of each value of ``stratum``, the same on every run.

    ``rows`` needs a ``doc_id``, whose hash decides.  Strata with fewer rows
    are taken whole.  The result never has more than twice ``per_stratum``
    rows per stratum on average, whatever repeats.
    """
    sizes = {r[stratum]: r["count"] for r in rows.groupBy(stratum).count().collect()}
    if not sizes:
        return rows.limit(0)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 40))
    share = F.element_at(
        F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, per_stratum / n))]), F.col(stratum)
    )
    return rows.where(draw < share * (1 << 40)).orderBy(draw).limit(2 * per_stratum * len(sizes))
