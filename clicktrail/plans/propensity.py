"""Purchase propensity: learn from message engagement which recipients purchase.

Every typed message becomes one example.  Its label is whether the message
led to a purchase (``purchased_at`` is set); its features describe how the
recipient engaged with it before buying (opened, clicked, how quickly,
bounced, unsubscribed, complained, blocked) and where it was sent (campaign
type, channel, platform, stream).  A Spark ML pipeline (string indexing,
one-hot encoding, logistic regression) is fitted on a deterministic share of
the messages chosen by a hash of the message id, and every message is then
scored, so the held-out share measures how well the model generalises.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.plans import normalize

CATEGORICAL = ["campaign_type", "channel", "platform", "stream"]
NUMERIC = [
    "opened",
    "clicked",
    "unsubscribed",
    "bounced",
    "complained",
    "blocked",
    "hours_to_open",
    "hours_to_click",
    "opens_span_hours",
]


def _hours(later: str, earlier: str) -> F.Column:
    """Hours between two zoneless times, or -1 when either is missing."""
    seconds = F.timestamp_diff("SECOND", F.col(earlier), F.col(later))
    return F.coalesce(seconds.cast("double") / 3600.0, F.lit(-1.0))


def message_features(raw_messages: DataFrame, campaigns: DataFrame) -> DataFrame:
    """One example per message row: label, engagement features and send context.

    ``raw_messages`` carries ``src_ord``; ``campaigns`` gives the channel (the
    first listed channel of a key, via a per-key minimum).
    """
    messages = normalize.build_messages(raw_messages, keep_order=True, extra=["platform", "stream", "message_type"])
    channel = campaigns.groupBy("campaign_type_id").agg(
        F.min("campaign_type").alias("campaign_type"), F.min("channel").alias("channel")
    )
    base = messages.join(channel, "campaign_type_id", "left")
    return base.select(
        "message_id",
        "campaign_type_id",
        "src_ord",
        F.col("purchased_at").isNotNull().cast("double").alias("label"),
        F.coalesce("campaign_type", F.lower(F.trim("message_type"))).alias("campaign_type"),
        F.coalesce("channel", F.lit("unknown")).alias("channel"),
        F.coalesce("platform", F.lit("none")).alias("platform"),
        F.coalesce("stream", F.lit("none")).alias("stream"),
        F.col("opened_first_time_at").isNotNull().cast("double").alias("opened"),
        F.col("clicked_first_time_at").isNotNull().cast("double").alias("clicked"),
        F.col("unsubscribed_at").isNotNull().cast("double").alias("unsubscribed"),
        (F.col("hard_bounced_at").isNotNull() | F.col("soft_bounced_at").isNotNull()).cast("double").alias("bounced"),
        F.col("complained_at").isNotNull().cast("double").alias("complained"),
        F.col("blocked_at").isNotNull().cast("double").alias("blocked"),
        _hours("opened_first_time_at", "sent_at").alias("hours_to_open"),
        _hours("clicked_first_time_at", "sent_at").alias("hours_to_click"),
        _hours("opened_last_time_at", "opened_first_time_at").alias("opens_span_hours"),
    )


def holdout_flag(message_id: F.Column, holdout_share: int = 20) -> F.Column:
    """True for the held-out share (in percent) of messages, chosen by a hash of the id."""
    return F.pmod(F.xxhash64(message_id), F.lit(100)) < holdout_share


def propensity_pipeline() -> Pipeline:
    """String indexing and one-hot encoding of the context, then logistic regression."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL])
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_vec" for c in CATEGORICAL], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def fit_and_score(examples: DataFrame, holdout_share: int = 20) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training share and score every example with its purchase probability."""
    flagged = examples.withColumn("holdout", holdout_flag(F.col("message_id"), holdout_share))
    # The optimiser passes over the training rows many times; keep them
    # materialised (spilling to disk) instead of re-deriving them each pass.
    train = flagged.where(~F.col("holdout")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = propensity_pipeline().fit(train)
    finally:
        train.unpersist()
    scored = model.transform(flagged).select(
        "message_id",
        "campaign_type_id",
        "src_ord",
        F.col("label").cast("boolean").alias("purchased"),
        vector_to_array("probability")[1].alias("purchase_score"),
        F.when(F.col("holdout"), F.lit("holdout")).otherwise(F.lit("train")).alias("split"),
    )
    return model, scored


def holdout_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of the scores on the held-out messages."""
    held = scored.where(F.col("split") == "holdout").select(
        F.col("purchased").cast("double").alias("label"), F.col("purchase_score").alias("score")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(held)
