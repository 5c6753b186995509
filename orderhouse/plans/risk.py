"""Late-delivery risk of open orders, learned from delivered orders.

An order is late when it reaches the customer on a later day than the
promised (estimated) delivery date.  Features are built per order with joins
and aggregates only: the promised lead time in days (bucketed, since lateness
falls steeply with it), the customer's region, the purchase month, and the
number, price and freight of the order's lines.  A logistic regression from
Spark ML is trained on delivered orders (distributed L-BFGS passes over the
data) and scores every open order: one not delivered, not canceled and not
unavailable, with no delivered export of the same id.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.operators import keep_first, null_safe_join
from orderhouse.session import saved
from orderhouse.sources.raw import ORDER_COLUMN

CLOSED_STATUSES = ["Delivered", "Canceled", "Unavailable"]
PROMISED_DAY_SPLITS = [-float("inf"), 0, 7, 14, 21, 28, 35, 42, 60, float("inf")]
# Probability thresholds of the reported risk bands.
HIGH_RISK, MEDIUM_RISK = 0.3, 0.1


def order_features(clean_orders: DataFrame, clean_items: DataFrame,
                   clean_customers: DataFrame) -> DataFrame:
    """One row per order row: identifiers, dates, label inputs and model features."""
    purchase = F.col("order_purchase_timestamp")
    promised = F.col("order_estimated_delivery_date")
    orders = clean_orders.where(F.col("order_id").isNotNull() & purchase.isNotNull()
                                & promised.isNotNull())
    lines = (clean_items.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("double").alias("lines"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("items_price"),
        F.coalesce(F.sum("freight_value"), F.lit(0.0)).alias("items_freight")))
    regions = keep_first(clean_customers.select("customer_id", "customer_region", ORDER_COLUMN),
                         ["customer_id"]).drop(ORDER_COLUMN)
    joined = null_safe_join(orders, regions, ["customer_id"])
    joined = joined.join(lines, "order_id", "left")
    return joined.select(
        "order_id", "customer_id", "order_status", purchase.alias("purchase_time"),
        promised.alias("promised_date"), F.col("order_delivered_customer_date").alias("delivered"),
        F.datediff(F.to_date(promised), F.to_date(purchase)).cast("double").alias("promised_days"),
        F.coalesce(F.col("customer_region"), F.lit("Unknown")).alias("region"),
        F.month(purchase).cast("double").alias("purchase_month"),
        F.log1p(F.coalesce(F.col("lines"), F.lit(0.0))).alias("log_lines"),
        F.log1p(F.greatest(F.coalesce(F.col("items_price"), F.lit(0.0)), F.lit(0.0)))
        .alias("log_price"),
        F.log1p(F.greatest(F.coalesce(F.col("items_freight"), F.lit(0.0)), F.lit(0.0)))
        .alias("log_freight"))


def training_rows(features: DataFrame) -> DataFrame:
    """Delivered orders with a delivery date, labelled late or on time."""
    delivered = features.where((F.col("order_status") == "Delivered")
                               & F.col("delivered").isNotNull())
    late = F.to_date("delivered") > F.to_date("promised_date")
    return delivered.withColumn("label", late.cast("double"))


def open_rows(features: DataFrame) -> DataFrame:
    """Orders still to be delivered, without a delivered export of the same id."""
    done = features.where(F.col("order_status") == "Delivered").select("order_id").distinct()
    pending = features.where(F.col("order_status").isNotNull()
                             & ~F.col("order_status").isin(CLOSED_STATUSES)
                             & F.col("delivered").isNull())
    return pending.join(done, "order_id", "left_anti")


def risk_pipeline() -> Pipeline:
    return Pipeline(stages=[
        Bucketizer(splits=PROMISED_DAY_SPLITS, inputCol="promised_days",
                   outputCol="promised_bucket", handleInvalid="keep"),
        StringIndexer(inputCol="region", outputCol="region_index", handleInvalid="keep"),
        OneHotEncoder(inputCols=["promised_bucket", "region_index", "purchase_month"],
                      outputCols=["promised_vec", "region_vec", "month_vec"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["promised_vec", "region_vec", "month_vec", "log_lines",
                                   "log_price", "log_freight"], outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.001, featuresCol="features",
                           labelCol="label"),
    ])


def fit(training: DataFrame) -> PipelineModel:
    return risk_pipeline().fit(training)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Risk of each row: probability of a late delivery and its band."""
    scored = model.transform(rows)
    risk = vector_to_array("probability")[1]
    band = (F.when(F.col("late_risk") >= HIGH_RISK, "High")
            .when(F.col("late_risk") >= MEDIUM_RISK, "Medium").otherwise("Low"))
    return (scored.withColumn("late_risk", risk).withColumn("risk_band", band)
            .select("order_id", "customer_id", "order_status", "purchase_time",
                    "promised_date", "promised_days", "late_risk", "risk_band"))


def held_out_auc(training: DataFrame, seed: int = 7, test_share: float = 0.2) -> float:
    """Area under the ROC curve on a held-out share of the delivered orders."""
    train, test = training.randomSplit([1 - test_share, test_share], seed=seed)
    model = fit(train)
    evaluator = BinaryClassificationEvaluator(labelCol="label",
                                              rawPredictionCol="rawPrediction")
    return evaluator.evaluate(model.transform(test))


def late_delivery_risk(clean_orders: DataFrame, clean_items: DataFrame,
                       clean_customers: DataFrame) -> DataFrame:
    """Open orders scored by the risk of arriving after the promised date."""
    # Saved, as each pass of the training reads them again.
    features = saved(order_features(clean_orders, clean_items, clean_customers))
    model = fit(training_rows(features))
    return score(model, open_rows(features))
