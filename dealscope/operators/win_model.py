"""Chance of winning a deal, learned from closed deals.

A logistic regression (Spark MLlib, trained across the cluster) on features
known before a deal closes: sector, closure-probability label, product, deal
size, and days from creation to the tentative close date. The actual close date,
``deal_status`` and the stage are left out: on closed deals they give the outcome
away. Open deals (neither Closed Won nor Closed Lost) are scored with the fitted
model. Where these features say nothing about the outcome, scores stay close to
the share of deals won.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.functions import exprs as X
from dealscope.operators import sales

CATEGORICAL = ["sector", "closure_probability", "product_deal"]
HASHED = 1 << 14


def features(deals: DataFrame) -> DataFrame:
    """Model inputs of every deal; missing values get their own category or flag."""
    cols = {c: F.coalesce(F.col(c), F.lit("(none)")) if c in deals.columns else F.lit("(none)") for c in CATEGORICAL}
    planned = X.floor_days(F.col("created_date"), F.col("tentative_close_date"))
    return deals.select(
        "*",
        *[v.alias(f"f_{c}") for c, v in cols.items()],
        F.log1p(F.greatest(F.coalesce(F.col("deal_value"), F.lit(0.0)), F.lit(0.0))).alias("f_log_value"),
        F.col("deal_value").isNull().cast("double").alias("f_no_value"),
        F.coalesce(planned, F.lit(0)).cast("double").alias("f_planned_days"),
        planned.isNull().cast("double").alias("f_no_dates"),
    )


def _pipeline(reg: float) -> Pipeline:
    # Sectors and products are free text. Hashing them needs no list of all values.
    numbers = ["f_log_value", "f_no_value", "f_planned_days", "f_no_dates"]
    hasher = FeatureHasher(inputCols=[f"f_{c}" for c in CATEGORICAL] + numbers, outputCol="features", numFeatures=HASHED)
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="won",
        regParam=reg,
        elasticNetParam=0.0,
        standardization=True,
        probabilityCol="m_probability",
        rawPredictionCol="m_raw",
        predictionCol="m_prediction",
    )
    return Pipeline(stages=[hasher, lr])


def closed_examples(deals: DataFrame) -> DataFrame:
    return features(deals.where(sales.is_closed())).withColumn("won", sales.is_won().cast("double"))


@dataclass
class WinModel:
    model: PipelineModel

    def score(self, deals: DataFrame) -> DataFrame:
        scored = self.model.transform(features(deals))
        return scored.withColumn("win_probability", vector_to_array("m_probability")[1])


def fit(deals: DataFrame, reg: float = 0.1) -> WinModel:
    return WinModel(_pipeline(reg).fit(closed_examples(deals)))


def win_probability_model(deals: DataFrame, reg: float = 0.1) -> DataFrame:
    """Open deals with their learned chance of being won and expected value."""
    model = fit(deals, reg)
    open_deals = deals.where(sales.is_open())
    return model.score(open_deals).select(
        "item_id",
        "name",
        "sector",
        "deal_stage",
        "deal_value",
        F.col("win_probability"),
        (F.col("deal_value") * F.col("win_probability")).alias("expected_value"),
    )


def holdout_log_loss(deals: DataFrame, seed: int = 7, reg: float = 0.1) -> tuple[float, float]:
    """Held-out log loss of the model and of the base-rate guess (train 80%, test 20%)."""
    examples = deals.where(sales.is_closed())
    train, test = examples.randomSplit([0.8, 0.2], seed)
    model = fit(train, reg)
    base = closed_examples(train).agg(F.avg("won")).first()[0]
    scored = model.score(test).withColumn("won", sales.is_won().cast("double"))
    eps = 1e-12

    def loss(p):
        p = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
        return -(F.col("won") * F.log(p) + (1 - F.col("won")) * F.log(1 - p))

    r = scored.agg(F.avg(loss(F.col("win_probability"))).alias("m"), F.avg(loss(F.lit(base))).alias("b")).first()
    return float(r["m"]), float(r["b"])
