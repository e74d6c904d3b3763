"""Forecast whether an asset's USD price rises over the next hour.

Features come from hourly USD bars (the price rollup): the last three hourly log
returns, the bar's high-low range, its number of observations, the change in
trailing volume and the hour of day.  The label says whether the next hour's
close is above this hour's.  A logistic regression (Spark ML, trained on the
executors) learns from the hours before a time cutoff and is scored on the
hours after it, so the reported accuracy is out of sample.  The final model
then scores each asset's latest hour.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickledger.operators.prices import rollup

FEATURES = ["r1", "r2", "r3", "range", "n", "volume_change", "hour_of_day"]


def hourly_features(prices: DataFrame, currency: str = "USD") -> DataFrame:
    """Per (id, hour): features from this and the previous bars, and the next-hour label.

    Lags use a window per asset ordered by hour; a lag only counts when the bars
    are exactly one hour apart.  The series of an asset has one row per hour, so
    its size is bounded by the time span, not by the number of observations.
    """
    bars = rollup(prices.filter(F.col("metadata.currency") == currency), 3600).filter(F.col("close") > 0)
    w = Window.partitionBy("id").orderBy("bucket_start")
    hour = F.expr("INTERVAL 1 HOUR")

    def lagged(col: str, k: int):
        return F.when(F.lag("bucket_start", k).over(w) == F.col("bucket_start") - F.expr(f"INTERVAL {k} HOURS"),
                      F.lag(col, k).over(w))

    df = bars.select(
        "id", F.col("bucket_start").alias("hour"), "close", "high", "low", "n", "volume_24h",
        lagged("close", 1).alias("c1"), lagged("close", 2).alias("c2"), lagged("close", 3).alias("c3"),
        lagged("volume_24h", 1).alias("v1"),
        F.when(F.lead("bucket_start", 1).over(w) == F.col("bucket_start") + hour, F.lead("close", 1).over(w))
        .alias("next_close"))
    def safe_ln(a, b):
        return F.when((a > 0) & (b > 0), F.ln(a / b))

    return df.select(
        "id", "hour", "close",
        F.coalesce(safe_ln(F.col("close"), F.col("c1")), F.lit(0.0)).alias("r1"),
        F.coalesce(safe_ln(F.col("c1"), F.col("c2")), F.lit(0.0)).alias("r2"),
        F.coalesce(safe_ln(F.col("c2"), F.col("c3")), F.lit(0.0)).alias("r3"),
        ((F.col("high") - F.col("low")) / F.col("close")).alias("range"),
        F.col("n").cast("double").alias("n"),
        F.coalesce(safe_ln(F.col("volume_24h"), F.col("v1")), F.lit(0.0)).alias("volume_change"),
        F.hour("hour").cast("double").alias("hour_of_day"),
        F.when(F.col("next_close").isNotNull(), (F.col("next_close") > F.col("close")).cast("double")).alias("label"))


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="skip"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def forecast_next_hour(prices: DataFrame, currency: str = "USD", train_fraction: float = 0.8) -> DataFrame:
    """Per asset: the probability that its price rises in the hour after its latest bar.

    Columns: id, as_of (latest hour), p_up, predicted_up, holdout_accuracy,
    holdout_auc, holdout_rows.  The cutoff between training and held-out hours is
    the ``train_fraction`` quantile of labelled hours.
    """
    feats = hourly_features(prices, currency).cache()
    labelled = feats.filter(F.col("label").isNotNull())
    latest = feats.withColumn("_last", F.max("hour").over(Window.partitionBy("id"))) \
        .filter(F.col("hour") == F.col("_last")).drop("_last")
    classes = labelled.select("label").distinct().count()
    if classes < 2:
        # nothing to learn from: every asset gets the observed rise rate (null without labels)
        rate = labelled.agg(F.avg("label")).first()[0]
        result = latest.select("id", F.col("hour").alias("as_of"), F.lit(rate).cast("double").alias("p_up"),
                               F.lit(rate is not None and rate > 0.5).alias("predicted_up"),
                               F.lit(None).cast("double").alias("holdout_accuracy"),
                               F.lit(None).cast("double").alias("holdout_auc"),
                               F.lit(0).cast("bigint").alias("holdout_rows"))
        return result
    cutoff = labelled.select(F.unix_micros("hour").cast("double").alias("t")).approxQuantile(
        "t", [train_fraction], 0.001)[0]
    split = F.unix_micros("hour") < F.lit(cutoff)
    train, test = labelled.filter(split), labelled.filter(~split)
    acc, auc, rows = None, None, 0
    if train.select("label").distinct().count() == 2 and test.limit(1).count():
        scored = _pipeline().fit(train).transform(test)
        auc = BinaryClassificationEvaluator(labelCol="label").evaluate(scored)
        stats = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
                           F.count(F.lit(1)).alias("rows")).first()
        acc, rows = stats["acc"], stats["rows"]
    final = _pipeline().fit(labelled)
    out = final.transform(latest)
    return out.select(
        "id", F.col("hour").alias("as_of"), vector_to_array("probability")[1].alias("p_up"),
        (F.col("prediction") == 1.0).alias("predicted_up"),
        F.lit(acc).cast("double").alias("holdout_accuracy"),
        F.lit(auc).cast("double").alias("holdout_auc"),
        F.lit(rows).cast("bigint").alias("holdout_rows"))
