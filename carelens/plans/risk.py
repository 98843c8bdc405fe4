"""Rejection risk: a logistic model that scores orders before they are served.

Features are the order's country, vertical, delivery type, payment and
take-out flags, plus its partner's smoothed rejection rate measured on the
training period only, so the held-out orders never see their own outcome.
Training uses Spark ML, whose optimiser aggregates gradients across the
cluster; the partner history is an ordinary aggregation joined back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions import rules
from carelens.sources import Tables

CATEGORICAL = ["country_name", "vertical", "delivery_type", "online_payment", "take_out"]
DEFAULT_CUTOFF = dt.date(2024, 12, 1)
PRIOR_WEIGHT = 50.0
FIT_DAYS = 61
REG_PARAM = 0.05


def order_features(orders: DataFrame) -> DataFrame:
    """One row per order id (copies collapse) with its raw features and label."""
    o = orders.dropDuplicates(["order_id"])
    return o.select(
        "order_id", "registered_date",
        F.col("restaurant.id").alias("partner_id"),
        F.coalesce(F.col("country.country_code"), F.lit("unknown")).alias("country_name"),
        F.coalesce(F.col("business_type.business_type_name"), F.lit("unknown")).alias("vertical"),
        F.coalesce(F.col("delivery_type"), F.lit("unknown")).alias("delivery_type"),
        F.coalesce(F.col("is_online_payment").cast("string"), F.lit("unknown")).alias("online_payment"),
        F.coalesce(F.col("is_take_out").cast("string"), F.lit("unknown")).alias("take_out"),
        F.coalesce(F.col("order_status") == F.lit(rules.REJECTED), F.lit(False)).cast("double").alias("label"))


def partner_history(train: DataFrame) -> tuple[DataFrame, float]:
    """Smoothed rejection rate per partner over the training orders, and the base rate."""
    base_rate = train.agg(F.avg("label")).first()[0] or 0.0
    history = (train.where(F.col("partner_id").isNotNull()).groupBy("partner_id")
               .agg(F.sum("label").alias("rejected"), F.count(F.lit(1)).alias("orders"))
               .select("partner_id", ((F.col("rejected") + F.lit(PRIOR_WEIGHT * base_rate))
                                      / (F.col("orders") + F.lit(PRIOR_WEIGHT))).alias("partner_reject_rate")))
    return history, base_rate


def with_history(df: DataFrame, history: DataFrame, base_rate: float) -> DataFrame:
    joined = df.join(history, "partner_id", "left")
    return joined.withColumn("partner_reject_rate", F.coalesce("partner_reject_rate", F.lit(base_rate)))


def fit_rejection_model(train: DataFrame):
    """Fit on ``train``, which is kept for the duration of the fit: every stage reads it again."""
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + ["partner_reject_rate"],
                                outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=REG_PARAM)
    train = train.persist()
    try:
        return Pipeline(stages=[indexer, encoder, assembler, model]).fit(train)
    finally:
        train.unpersist()


def score_orders(orders: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF, fit_days: int = FIT_DAYS) -> DataFrame:
    """Train on orders registered before ``cutoff``; score the orders from ``cutoff`` on.

    The model is fitted on the last ``fit_days`` before the cutoff, with partner
    rates measured on the orders before that, so no training row sees its own
    outcome in its features; held-out orders get rates from every order before
    the cutoff.
    """
    features = order_features(orders)
    fit_start = cutoff - dt.timedelta(days=fit_days)
    before = features.where(F.col("registered_date") < F.lit(cutoff))
    fit_rows = before.where(F.col("registered_date") >= F.lit(fit_start))
    test = features.where(F.col("registered_date") >= F.lit(cutoff))
    fit_history, fit_rate = partner_history(before.where(F.col("registered_date") < F.lit(fit_start)))
    model = fit_rejection_model(with_history(fit_rows, fit_history, fit_rate))
    history, base_rate = partner_history(before)
    scored = model.transform(with_history(test, history, base_rate))
    return scored.select(
        "order_id", "registered_date", "country_name", "partner_id",
        vector_to_array("probability")[1].alias("rejection_risk"),
        F.col("label").cast("long").alias("is_rejected"))


def rejection_risk_model(spark: SparkSession, base_dir: str, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Held-out orders scored for rejection risk by a model trained on earlier orders."""
    return score_orders(Tables(spark, base_dir).read("order_facts"), cutoff)
