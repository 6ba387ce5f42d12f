"""Learned models over the order history, trained with Spark ML.

All three models train on distributed DataFrames with Spark ML estimators;
features are built from built-in expressions.  Customer-history features come
from per-customer daily counts, so a customer's window holds at most one row
per calendar day however many orders the customer has.

* ``cancellation_model``: logistic regression for whether an order ends
  cancelled, trained on orders before a cutoff date and scored on later ones.
* ``customer_value_clusters``: k-means groups of customers on standardised
  log spend, order count, recency and tenure.
* ``churn_propensity``: logistic regression for "no completed order in the
  next 90 days", trained on earlier 90-day periods and scored at the run date.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import date_lit
from ledgerloom.params import AS_OF, CANCELLED, COMPLETED
from ledgerloom.session import ensure_checkpoint_dir

CANCELLATION_CUTOFF = date(2025, 1, 1)


def _text_category(column: str) -> F.Column:
    return F.coalesce(F.nullif(F.lower(F.trim(column)), F.lit("")), F.lit("unknown"))


def prior_history(orders: DataFrame) -> DataFrame:
    """Per (customer_id, order_date): the customer's orders of earlier days, and the cancellations recorded on earlier days.

    A cancellation counts from the day after it was recorded, so that an order is judged by what was known when
    it was placed.  One without a time of recording never counts.
    """
    recorded = F.greatest("order_date", F.col("updated_at").cast("date"))
    placed = orders.select("customer_id", "order_date", F.lit(1).alias("_placed"), F.lit(0).alias("_cancelled"))
    cancelled = orders.where((F.col("order_status") == CANCELLED) & F.col("updated_at").isNotNull()).select(
        "customer_id", recorded.alias("order_date"), F.lit(0).alias("_placed"), F.lit(1).alias("_cancelled")
    )
    daily = placed.union(cancelled).groupBy("customer_id", "order_date").agg(F.sum("_placed").alias("_n"), F.sum("_cancelled").alias("_c"))
    before = Window.partitionBy("customer_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    return daily.select(
        "customer_id",
        "order_date",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("double").alias("prior_orders"),
        F.coalesce(F.sum("_c").over(before), F.lit(0)).cast("double").alias("prior_cancellations"),
    )


def cancellation_features(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per staged order: label ``cancelled`` and the raw features."""
    registered = customers.groupBy("customer_id").agg(F.min("registration_date").alias("_registered"))
    rows = (
        orders.join(prior_history(orders), ["customer_id", "order_date"], "left")
        .join(registered, "customer_id", "left")
    )
    return rows.select(
        "order_id",
        "order_date",
        F.coalesce(F.col("order_status") == CANCELLED, F.lit(False)).cast("double").alias("cancelled"),
        F.log1p(F.col("total_amount").cast("double")).alias("log_amount"),
        _text_category("payment_method").alias("payment_method"),
        _text_category("currency").alias("currency"),
        F.coalesce(F.dayofweek("order_date").cast("double"), F.lit(0.0)).alias("day_of_week"),
        F.coalesce(F.month("order_date").cast("double"), F.lit(0.0)).alias("month"),
        # orders entered without a creation time count as entered on the order date
        F.coalesce(F.datediff(F.col("created_at").cast("date"), F.col("order_date")).cast("double"), F.lit(0.0)).alias(
            "entry_delay_days"
        ),
        F.coalesce(F.datediff("order_date", "_registered"), F.lit(0)).cast("double").alias("days_registered"),
        F.coalesce("prior_orders", F.lit(0.0)).alias("prior_orders"),
        F.coalesce("prior_cancellations", F.lit(0.0)).alias("prior_cancellations"),
    )


def _stored(df: DataFrame) -> DataFrame:
    """Writes a feature table once to the shared checkpoint folder.

    Every estimator in a pipeline makes its own pass over the training
    data; reading stored features keeps those passes from re-running the
    joins and aggregates that built them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _classifier(categoricals: list[str], numerics: list[str], label: str) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in categoricals]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in categoricals], outputCols=[f"{c}_vec" for c in categoricals])
    assembler = VectorAssembler(inputCols=numerics + [f"{c}_vec" for c in categoricals], outputCol="_raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_raw", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol=label, weightCol="_weight", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, scaler, lr])


def _balanced(df: DataFrame, label: str) -> DataFrame:
    """Adds ``_weight`` so both classes weigh the same in training."""
    rate = df.agg(F.avg(label)).scalar()
    return df.withColumn(
        "_weight", F.when(F.col(label) == 1, 0.5 / F.greatest(rate, F.lit(1e-9))).otherwise(0.5 / F.greatest(1 - rate, F.lit(1e-9)))
    )


def cancellation_model(orders: DataFrame, customers: DataFrame, cutoff: date = CANCELLATION_CUTOFF) -> DataFrame:
    """Held-out orders (dated on or after ``cutoff``) with the predicted chance of ending cancelled."""
    data = _stored(cancellation_features(orders, customers).where(F.col("log_amount").isNotNull()))
    train = _balanced(data.where(F.col("order_date") < date_lit(cutoff)), "cancelled")
    test = data.where(F.col("order_date") >= date_lit(cutoff)).withColumn("_weight", F.lit(1.0))
    numerics = ["log_amount", "day_of_week", "month", "entry_delay_days", "days_registered", "prior_orders", "prior_cancellations"]
    model = _classifier(["payment_method", "currency"], numerics, "cancelled").fit(train)
    scored = model.transform(test)
    return scored.select(
        "order_id", "order_date", (F.col("cancelled") == 1).alias("cancelled"),
        vector_to_array("probability")[1].alias("p_cancel"),
    )


def customer_profile(fact: DataFrame, as_of: date, before_only: bool = True) -> DataFrame:
    """Per customer with completed orders: spend, orders, recency and tenure as of ``as_of``.

    With ``before_only`` only orders dated before ``as_of`` count (training
    cutoffs); otherwise every completed order counts, so pre-orders dated
    after ``as_of`` give a negative recency instead of dropping the customer.
    """
    rows = fact.where(F.col("order_status") == COMPLETED)
    if before_only:
        rows = rows.where(F.col("order_date") < date_lit(as_of))
    return rows.groupBy("customer_id").agg(
        F.sum("revenue").cast("double").alias("spend"),
        F.count_distinct("order_id").cast("double").alias("orders"),
        F.datediff(date_lit(as_of), F.max("order_date")).cast("double").alias("recency_days"),
        F.datediff(date_lit(as_of), F.min("customer_registration_date")).cast("double").alias("tenure_days"),
    )


def customer_value_clusters(fact: DataFrame, k: int = 4, as_of: date = AS_OF, seed: int = 7) -> DataFrame:
    """Customers grouped by k-means on standardised log spend, orders, recency and tenure."""
    profile = customer_profile(fact, as_of, before_only=False)
    features = _stored(profile.select(
        "*",
        F.log1p(F.coalesce("spend", F.lit(0.0))).alias("_log_spend"),
        F.log1p("orders").alias("_log_orders"),
        F.coalesce("recency_days", F.lit(0.0)).alias("_recency"),
        F.coalesce("tenure_days", F.lit(0.0)).alias("_tenure"),
    ))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["_log_spend", "_log_orders", "_recency", "_tenure"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
    ])
    model = pipeline.fit(features)
    return model.transform(features).select(
        "customer_id", "cluster", "spend", "orders", "recency_days", "tenure_days"
    )


def churn_examples(fact: DataFrame, cutoff: date, horizon: int = 90) -> DataFrame:
    """Customers active before ``cutoff`` with features then and ``churned`` in the next ``horizon`` days."""
    profile = customer_profile(fact, cutoff)
    window_end = cutoff + timedelta(days=horizon)
    later = (
        fact.where(
            (F.col("order_status") == COMPLETED)
            & (F.col("order_date") >= date_lit(cutoff))
            & (F.col("order_date") < date_lit(window_end))
        )
        .select("customer_id")
        .distinct()
        .withColumn("_active", F.lit(True))
    )
    return profile.join(later, "customer_id", "left").select(
        "customer_id", "spend", "orders", "recency_days", "tenure_days",
        F.when(F.col("_active"), 0.0).otherwise(1.0).alias("churned"),
        F.lit(str(cutoff)).alias("cutoff"),
    )


def churn_propensity(fact: DataFrame, as_of: date = AS_OF, horizon: int = 90, periods: int = 4) -> DataFrame:
    """Chance that each customer places no completed order in the ``horizon`` days after ``as_of``.

    Trains on ``periods`` earlier cutoffs whose outcome is already known and
    scores the customers active before ``as_of``.
    """
    # every period reads the completed orders again, so they are stored once
    completed = fact.where(F.col("order_status") == COMPLETED)
    fact = _stored(completed.select("customer_id", "order_id", "order_status", "order_date", "revenue", "customer_registration_date"))
    cutoffs = [as_of - timedelta(days=horizon * k) for k in range(1, periods + 1)]
    train = churn_examples(fact, cutoffs[0], horizon)
    for c in cutoffs[1:]:
        train = train.unionByName(churn_examples(fact, c, horizon))
    numerics = ["_log_spend", "_log_orders", "recency_days", "tenure_days"]

    def prepared(df: DataFrame) -> DataFrame:
        filled = df.fillna(0.0, ["spend", "recency_days", "tenure_days"])
        return filled.withColumns({"_log_spend": F.log1p("spend"), "_log_orders": F.log1p("orders")})

    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=numerics, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="churned", weightCol="_weight", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(_balanced(_stored(prepared(train)), "churned"))
    # orders dated after the run date belong to the period to predict; who has only those is scored without a history
    everyone = fact.select("customer_id").distinct()
    current = prepared(everyone.join(customer_profile(fact, as_of), "customer_id", "left").fillna(0.0, ["orders"]))
    return model.transform(current).select(
        "customer_id", "recency_days", "orders", vector_to_array("probability")[1].alias("churn_probability")
    )
