"""Reports built on the campaign conversion result and on the timing log.

The conversion result has one row per campaign, so these are small
aggregates; sums over campaigns count a user once per campaign that reached
them, as the campaign dashboards do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ENGINES = ["postgres", "mongodb", "orioledb"]


def purchase_ratio(conversion: DataFrame) -> DataFrame:
    """Recipients split into 'Purchased' and 'Not Purchased', summed over campaigns."""
    totals = conversion.agg(
        F.coalesce(F.sum("users_purchased"), F.lit(0)).cast("bigint").alias("Purchased"),
        (F.coalesce(F.sum("users_received"), F.lit(0)) - F.coalesce(F.sum("users_purchased"), F.lit(0)))
        .cast("bigint")
        .alias("Not Purchased"),
    )
    return totals.unpivot([], ["Purchased", "Not Purchased"], "label", "users")


def reach_by_campaign_type(conversion: DataFrame) -> DataFrame:
    """Users reached per campaign type, summed over that type's campaigns."""
    return conversion.groupBy("campaign_type").agg(F.sum("users_received").cast("bigint").alias("users_received"))


def campaigns_by_channel(conversion: DataFrame) -> DataFrame:
    """Campaigns per channel among the campaigns in the conversion result."""
    return conversion.groupBy("channel").agg(F.count("campaign_id").alias("campaigns"))


def reach_by_channel(conversion: DataFrame) -> DataFrame:
    """Users reached per channel, summed over that channel's campaigns."""
    return conversion.groupBy("channel").agg(F.sum("users_received").cast("bigint").alias("users_received"))


def share_of_total(df: DataFrame, value: str, places: int = 1) -> DataFrame:
    """Each row's ``value`` as an exact percentage of the column total, rounded half up.

    Adds ``share_percent`` (``decimal(3 + places, places)``) and a slice
    label ``'<share>%\\n(<value>)'``.  The total comes from a window over
    the whole input, which is meant for small per-group summaries such as
    one row per channel.
    """
    total = F.sum(value).over(Window.partitionBy())
    scale = 10**places
    v = F.col(value).cast("bigint")
    units = F.floor((v * (200 * scale) + total) / (total * 2)).cast("bigint")
    dtype = f"decimal({3 + places},{places})"
    share = F.when(total > 0, (units.cast("decimal(20,0)") / F.lit(scale)).cast(dtype))
    return df.withColumn("share_percent", share).withColumn(
        "label", F.concat(F.col("share_percent").cast("string"), F.lit("%\n("), F.col(value).cast("string"), F.lit(")"))
    )


def channel_reach_share(conversion: DataFrame) -> DataFrame:
    """Each channel's reached users and its share of all channels, with a slice label."""
    return share_of_total(reach_by_channel(conversion), "users_received")


def conversion_preview(conversion: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best-converting campaigns, ranked, with the total row count on every row.

    The window runs over the conversion result, which has one row per
    campaign.
    """
    order = Window.orderBy(
        F.col("purchase_percentage").desc_nulls_last(),
        F.col("campaign_type").asc(),
        F.col("campaign_id").asc(),
        F.col("channel").asc(),
    )
    ranked = conversion.select(
        F.row_number().over(order).alias("rank"),
        "campaign_id",
        "campaign_type",
        "channel",
        "users_received",
        "users_purchased",
        "purchase_percentage",
        F.count(F.lit(1)).over(Window.partitionBy()).alias("total_rows"),
    )
    return ranked.where(F.col("rank") <= n)


def timing_runs(bench_runs: DataFrame, engines: Sequence[str] = ENGINES) -> DataFrame:
    """The timing log in long form: one row per (query, run, engine) with a non-null time."""
    return bench_runs.unpivot(["query", "run"], list(engines), "engine", "seconds").where(
        F.col("seconds").isNotNull()
    )


def timing_summary(bench_runs: DataFrame, engines: Sequence[str] = ENGINES) -> DataFrame:
    """Runs, mean and sample standard deviation of the time per query and engine."""
    return (
        timing_runs(bench_runs, engines)
        .groupBy("query", "engine")
        .agg(
            F.count("seconds").alias("runs"),
            F.avg("seconds").alias("mean_seconds"),
            F.stddev_samp("seconds").alias("sd_seconds"),
        )
    )


def timing_matrix(bench_runs: DataFrame, engines: Sequence[str] = ENGINES) -> DataFrame:
    """Mean time with queries as rows and engines as columns (null when no run)."""
    means = bench_runs.groupBy("query").agg(*[F.avg(e).alias(e) for e in engines])
    return means.select("query", *[F.col(e).cast("double").alias(e) for e in engines])
