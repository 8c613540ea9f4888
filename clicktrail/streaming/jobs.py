"""Streaming versions of the ingest, upsert and reporting jobs.

Inputs are folders of Parquet files read with ``readStream`` and a declared
schema; ``pattern`` selects the files (for example ``messages.parquet`` or
``messages-*.parquet``) and ``max_files`` sets how many files each
micro-batch takes.  Files are taken in arrival order, and rows carry
``src_ord`` = (file path, row index) so "first in file order" rules work
within and across batches.  Progress is recorded in ``checkpoint``; running
a job again with the same checkpoint resumes where it stopped.

Each job runs with an ``availableNow`` trigger, processing everything that
has arrived and then returning the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicktrail.functions import device_id_of, parse_time, user_id_of
from clicktrail.operators.merge import absent_rows
from clicktrail.plans import conversion, normalize
from clicktrail.plans.products import COUNTED_TYPES, top_products_from_counts
from clicktrail.schemas import MESSAGE_TIMES, RAW_FIRST_PURCHASES, RAW_MESSAGES, RAW_SHOP_EVENTS, USER_DEVICES
from clicktrail.sources.raw import ORDER
from clicktrail.streaming.store import ChangeLog, every_row, latest_row


def read_stream(
    spark: SparkSession, folder: str, pattern: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files of ``folder`` matching ``pattern``, adding ``src_ord``.

    A match may also be a folder, as tables of several files are; then its files are read.
    The braces make the path a glob, as a plain path would have to be a folder.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    df = reader.parquet(f"{folder.rstrip('/')}/{{{pattern}}}")
    return df.withColumn(
        ORDER, F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    )


def run_available(writer, checkpoint: str) -> None:
    """Start a stream writer on everything available now and wait for it to finish."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def ingest_messages(
    spark: SparkSession, folder: str, pattern: str, table: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Append typed messages from a stream of raw files to the Parquet table ``table``.

    The file sink commits each batch in its own log together with the
    source offsets, so a stop and restart neither loses nor duplicates rows.
    Late rows are accepted whatever their time; repeated rows stay repeated.
    """
    typed = normalize.build_messages(read_stream(spark, folder, pattern, RAW_MESSAGES, max_files))
    run_available(typed.writeStream.format("parquet").option("path", table), checkpoint)
    return spark.read.parquet(table)


def upsert_user_devices(
    spark: SparkSession,
    folder: str,
    messages_pattern: str,
    purchases_pattern: str,
    state: str,
    checkpoint: str,
    max_files: int | None = None,
) -> DataFrame:
    """Keep the devices table current as messages and first purchases arrive.

    The two streams are unioned into one stream of observations.  Each batch
    adds its distinct device candidates and first-purchase dates, with their
    earliest position, to the stored state, picks the device row anew for the
    clients it names and stores those rows.  The result equals a batch build
    over all input however it was split into batches.
    """
    candidate_cols = ["client_id", "platform", "email_provider", "stream"]
    messages = read_stream(spark, folder, messages_pattern, RAW_MESSAGES, max_files).select(
        F.lit("m").alias("kind"), *candidate_cols, F.lit(None).cast("timestamp_ntz").alias("first_purchase_date"), ORDER
    )
    purchases = read_stream(spark, folder, purchases_pattern, RAW_FIRST_PURCHASES, max_files).select(
        F.lit("f").alias("kind"),
        "client_id",
        *[F.lit(None).cast("string").alias(c) for c in candidate_cols[1:]],
        parse_time("first_purchase_date").alias("first_purchase_date"),
        ORDER,
    )

    def earliest_candidates(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*candidate_cols).agg(F.min(ORDER).alias(ORDER))

    def earliest_dates(rows: DataFrame) -> DataFrame:
        return rows.groupBy("client_id", "first_purchase_date").agg(F.min(ORDER).alias(ORDER))

    log = ChangeLog(
        spark,
        state,
        {
            "candidates": (messages.select(*candidate_cols, ORDER).schema, earliest_candidates),
            "dates": (purchases.select("client_id", "first_purchase_date", ORDER).schema, earliest_dates),
            "devices": (USER_DEVICES, latest_row("client_id")),
        },
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        candidates = earliest_candidates(batch.where("kind = 'm'"))
        dates = earliest_dates(batch.where("kind = 'f'"))
        named = batch.select(F.col("client_id").alias("named")).distinct()

        def of_named_clients(table: str, new: DataFrame) -> DataFrame:
            stored = log.changes(table, batch_id).drop("_batch")
            return stored.join(named, F.col("client_id").eqNullSafe(F.col("named")), "left_semi").unionByName(new)

        devices = normalize.pick_devices(
            earliest_candidates(of_named_clients("candidates", candidates))
            .withColumnRenamed(ORDER, "message_ord")
            .withColumns({"user_id": user_id_of("client_id"), "device_id": device_id_of("client_id")}),
            earliest_dates(of_named_clients("dates", dates)).withColumnRenamed(ORDER, "purchase_ord"),
        )
        log.write(batch_id, {"candidates": candidates, "dates": dates, "devices": devices})
        batch.unpersist()

    run_available(messages.unionByName(purchases).writeStream.foreachBatch(merge), checkpoint)
    return log.read("devices")


def merge_message_nodes(
    spark: SparkSession, folder: str, pattern: str, state: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Merge batches of messages into stored message nodes, inserting only absent ids.

    A stored id keeps its values; a new id enters with its first row in file
    order.  A batch reads only the stored ids and writes only the new nodes,
    and merging the same batch again changes nothing.
    """
    typed = normalize.build_messages(read_stream(spark, folder, pattern, RAW_MESSAGES, max_files), keep_order=True)
    rows = typed.select("message_id", *MESSAGE_TIMES, ORDER).where(F.col("message_id").isNotNull())
    log = ChangeLog(spark, state, {"nodes": (rows.drop(ORDER).schema, every_row)})

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = absent_rows(log.changes("nodes", batch_id), batch, ["message_id"], [ORDER])
        log.write(batch_id, {"nodes": new.drop(ORDER)})

    run_available(rows.writeStream.foreachBatch(merge), checkpoint)
    return log.read("nodes")


def keep_current(spark: SparkSession, groups: DataFrame, keys: list[str], state: str, checkpoint: str) -> DataFrame:
    """Run the streaming aggregate ``groups`` on all that is available and return its current rows.

    Spark's state store holds the groups between batches.  Each batch gives
    the groups it changed, and these are added to the log below ``state``.
    """
    log = ChangeLog(spark, state, {"groups": (groups.schema, latest_row(*keys))})

    def merge(batch: DataFrame, batch_id: int) -> None:
        log.write(batch_id, {"groups": batch})

    run_available(groups.writeStream.outputMode("update").foreachBatch(merge), checkpoint)
    return log.read("groups")


def campaign_conversion(
    spark: SparkSession,
    folder: str,
    pattern: str,
    devices: DataFrame,
    campaigns: DataFrame,
    state: str,
    checkpoint: str,
    max_files: int | None = None,
) -> DataFrame:
    """Campaign conversion kept current while messages stream in.

    The stream is joined to the static devices table and aggregated to one
    row per (campaign key, user) with a "purchased" flag; Spark's state
    store keeps those rows across batches, and every batch's changed rows
    are added to a log.  The per-campaign counts are computed
    from its current rows, exactly as the batch job does.  No watermark is set, so
    late rows always count.
    """
    typed = normalize.build_messages(read_stream(spark, folder, pattern, RAW_MESSAGES, max_files))
    reached = (
        typed.select("client_id", "campaign_type_id", F.col("purchased_at").isNotNull().cast("int").alias("p"))
        .join(devices.select("client_id", "user_id"), "client_id")
        .groupBy("campaign_type_id", "user_id")
        .agg(F.max("p").alias("purchased"))
    )
    people = keep_current(spark, reached, ["campaign_type_id", "user_id"], state, checkpoint)
    return conversion.summarise(people, campaigns, "user_id", "half_up", None).select(*conversion.RESULT_COLUMNS)


def top_products(
    spark: SparkSession,
    folder: str,
    pattern: str,
    devices: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    state: str,
    checkpoint: str,
    max_files: int | None = None,
    k: int = 5,
) -> DataFrame:
    """Each client's top ``k`` products kept current while shop events stream in.

    Per-(user, product) counts of views and purchases live in Spark's state
    store; each batch's changed counts are added to a log, and the ranking runs
    over its current rows as in the batch job.
    """
    events = read_stream(spark, folder, pattern, RAW_SHOP_EVENTS, max_files)
    counts = (
        events.where(F.col("event_type").isin(*COUNTED_TYPES))
        .groupBy("user_id", "product_id")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )
    current = keep_current(spark, counts, ["user_id", "product_id"], state, checkpoint)
    return top_products_from_counts(current, devices, products, categories, k)


def event_counts_by_hour(
    spark: SparkSession, folder: str, pattern: str, state: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Hourly counts of shop events and distinct users per event type, over the event stream.

    Rows are grouped by one-hour tumbling window, type and user in Spark's
    state store; changed groups are added to a log, and the final counts sum
    events and count users per (window, type).  Rows whose time does not parse
    are dropped; late rows always count.
    """
    events = read_stream(spark, folder, pattern, RAW_SHOP_EVENTS, max_files)
    timed = events.select(parse_time("event_time").alias("t"), "event_type", "user_id").where(F.col("t").isNotNull())
    per_user = (
        timed.groupBy(F.window("t", "1 hour").start.alias("window_start"), "event_type", "user_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    current = keep_current(spark, per_user, ["window_start", "event_type", "user_id"], state, checkpoint)
    return current.groupBy("window_start", "event_type").agg(
        F.sum("events").cast("bigint").alias("events"), F.count("user_id").alias("users")
    )
