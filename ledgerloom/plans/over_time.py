"""Reports that need each row as it was known, or as it held, at another time.

All of them put events into one time order per key and carry values forward.  A key with many events is
split by day: a window inside each (key, day), and one over a summary row per day, which the calendar bounds.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import date_lit
from ledgerloom.functions.cleaning import cast_money, normalize_upper
from ledgerloom.params import AS_OF, COMPLETED, START_DATE
from ledgerloom.plans.staging import order_keep_condition

MONEY_SUM = "decimal(28,2)"


def orders_with_customer(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Each row of ``orders`` with the attributes that its customer had on ``order_date``.

    ``history`` has validity intervals that follow each other without gaps (see ``versions.customer_history``).  ``match``
    is 'valid' if an interval holds the order date, 'earliest' if the date lies before all of them, which then
    gives the attributes of the first, and 'none' without a customer, a date or a history.
    """
    attributes = {
        "first_name": "first_name",
        "last_name": "last_name",
        "email": "email",
        "registration_date": "customer_registration_date",
        "status": "customer_status",
    }
    columns = ["order_id", "customer_id", "order_date", "order_status", "total_amount"]
    person = F.struct(*[F.col(own).alias(name) for own, name in attributes.items()])
    # an interval of zero length holds at no time
    held = history.where("valid_to IS NULL OR valid_to > valid_from").select("customer_id", F.col("valid_from").alias("at"), person.alias("person"))
    known = F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    placed = orders.where(known).select("customer_id", F.col("order_date").alias("at"), F.struct(*[c for c in columns if c != "customer_id"]).alias("placed"))
    events = held.unionByName(placed, allowMissingColumns=True).withColumn("day", F.to_date("at"))

    days = events.groupBy("customer_id", "day").agg(
        F.max(F.when(F.col("person").isNotNull(), F.struct("at", "person"))).alias("last"),
        F.min(F.when(F.col("person").isNotNull(), F.struct("at", "person"))).alias("first"),
    )
    before = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        "customer_id",
        "day",
        F.last("last.person", ignorenulls=True).over(before).alias("carried"),
        F.min("first").over(Window.partitionBy("customer_id")).getField("person").alias("earliest"),
    )
    # a version counts from its very instant on
    in_day = Window.partitionBy("customer_id", "day").orderBy("at", F.col("person").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    matched = events.withColumn("now", F.last("person", ignorenulls=True).over(in_day)).where("placed IS NOT NULL").join(days, ["customer_id", "day"])
    valid = F.coalesce("now", "carried")
    match = F.when(valid.isNotNull(), "valid").when(F.col("earliest").isNotNull(), "earliest").otherwise("none")
    matched = matched.select("placed.*", "customer_id", F.coalesce(valid, "earliest").alias("person"), match.alias("match"))
    others = orders.where(~known).select(*columns).withColumn("match", F.lit("none"))
    return matched.unionByName(others, allowMissingColumns=True).select(*columns, *[f"person.{name}" for name in attributes.values()], "match")


def _next_month(day: Column | str) -> Column:
    return F.add_months(F.trunc(day, "month"), 1)


def revenue_as_reported(
    raw_orders: DataFrame, first_report: date = date(2020, 2, 1), last_report: date = AS_OF, start_date: date = START_DATE
) -> DataFrame:
    """Completed orders and revenue of every order month, as known at the start of each later month.

    A version is known from the month start after its ``updated_at``, until a newer one is.  So each adds its amount once and
    withdraws it once, and running sums over the changes give every report.
    """
    completed = order_keep_condition(start_date) & (normalize_upper("order_status") == COMPLETED)
    version = F.struct(
        "updated_at",
        F.when(completed, F.trunc("order_date", "month")).alias("order_month"),
        F.when(completed, cast_money("total_amount")).alias("amount"),
    )
    since = F.greatest(_next_month(F.to_date("updated_at")), date_lit(first_report))
    # of the versions between two reports only the newest is ever reported
    known = raw_orders.where("updated_at IS NOT NULL").groupBy("order_id", since.alias("since")).agg(F.max(version).alias("version"))
    until = F.lead("since").over(Window.partitionBy("order_id").orderBy("since"))
    known = known.select("since", until.alias("until"), "version.*").where("order_month IS NOT NULL")

    change = lambda at, sign: F.struct(F.col(at).alias("known_at"), F.lit(sign).alias("sign"))
    changes = known.select("order_month", "amount", F.explode(F.array(change("since", 1), change("until", -1))).alias("c"))
    changes = changes.where(F.col("c.known_at") <= date_lit(last_report)).groupBy("order_month", "c.known_at")
    changes = changes.agg(F.sum("c.sign").alias("orders"), F.sum(F.col("amount") * F.col("c.sign")).cast(MONEY_SUM).alias("revenue"))

    # from here on there are at most a few rows for each pair of months
    reports = F.explode(F.sequence(date_lit(first_report), date_lit(last_report), F.expr("INTERVAL 1 MONTH"))).alias("known_at")
    silent = changes.select("order_month").distinct().select("order_month", reports)
    nothing = silent.select("*", F.lit(0).cast("long").alias("orders"), F.lit(0).cast(MONEY_SUM).alias("revenue"))
    so_far = Window.partitionBy("order_month").orderBy("known_at").rowsBetween(Window.unboundedPreceding, 0)
    steps = changes.unionByName(nothing).groupBy("order_month", "known_at").agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    summed = steps.select(
        "order_month",
        "known_at",
        F.sum("orders").over(so_far).alias("completed_orders"),
        F.sum("revenue").over(so_far).cast(MONEY_SUM).alias("revenue"),
    )
    return summed.where("order_month < known_at AND completed_orders > 0")


def daily_rates(rates: DataFrame, last_day: date) -> DataFrame:
    """``(currency, day, usd_rate)`` for each day from a currency's first rate to ``last_day``.

    The rate published last counts for its day, and days without a rate have the one before.
    """
    newest = rates.groupBy("currency", "rate_date").agg(F.max(F.struct("published_at", "usd_rate")).getField("usd_rate").alias("usd_rate"))
    following = F.lead("rate_date").over(Window.partitionBy("currency").orderBy("rate_date"))
    days = F.sequence("rate_date", F.coalesce(F.date_sub(following, 1), date_lit(last_day)))
    return newest.withColumn("days", days).select("currency", F.explode("days").alias("day"), "usd_rate")


def convert_orders(fact: DataFrame, rates: DataFrame) -> DataFrame:
    """The completed orders of ``fact`` with ``revenue_usd``, NULL where the currency is unknown or has no rate yet."""
    last_day = rates.agg(F.max("rate_date")).first()[0] or date.min
    rate = F.when(F.col("currency") == "USD", F.lit(1).cast("decimal(12,6)")).otherwise(F.col("usd_rate"))
    completed = fact.where(F.col("order_status") == COMPLETED).withColumn("day", F.least("order_date", date_lit(last_day)))
    converted = completed.join(daily_rates(rates, last_day), ["currency", "day"], "left")
    return converted.select(*fact.columns, F.round(F.col("revenue") * rate, 2).cast(MONEY_SUM).alias("revenue_usd"))


def monthly_revenue_usd(converted: DataFrame) -> DataFrame:
    """Converted orders, their dollars and the orders left out, per month of ``order_date``."""
    return converted.groupBy(F.trunc("order_date", "month").alias("order_month")).agg(
        F.count("revenue_usd").alias("converted_orders"),
        F.coalesce(F.sum("revenue_usd"), F.lit(0)).cast(MONEY_SUM).alias("revenue_usd"),
        F.count_if(F.col("revenue_usd").isNull()).alias("unconverted_orders"),
    )


def order_status_flow(raw_orders: DataFrame) -> DataFrame:
    """Moves from one cleaned status to another, the orders that make them, and how long these waited before.

    Versions in a row with the same status are one stay, which begins with the first of them.  NULL is a status.
    """
    versions = raw_orders.select("order_id", "updated_at", normalize_upper("order_status").alias("status")).distinct()
    in_time = Window.partitionBy("order_id").orderBy("updated_at", "status")
    number, previous = F.row_number().over(in_time), F.lag("status").over(in_time)
    stays = versions.withColumn("begins", (number == 1) | ~F.col("status").eqNullSafe(previous)).where("begins")
    entered = F.lag("updated_at").over(in_time)
    moves = stays.select("order_id", F.lag("status").over(in_time).alias("from_status"), F.col("status").alias("to_status"), "updated_at", entered.alias("entered"))
    waited = F.expr("timestampdiff(MICROSECOND, entered, updated_at)")
    moves = moves.where("entered IS NOT NULL").withColumn("waited", waited)
    # per order first, so that counting orders moves less
    per_order = moves.groupBy("from_status", "to_status", "order_id").agg(F.count(F.lit(1)).alias("moves"), F.sum("waited").alias("sum"), F.max("waited").alias("max"))
    hours = lambda micros: micros / F.lit(3.6e9)
    return per_order.groupBy("from_status", "to_status").agg(
        F.sum("moves").alias("moves"),
        F.count(F.lit(1)).alias("orders"),
        hours(F.sum("sum") / F.sum("moves")).alias("mean_wait_hours"),
        hours(F.max("max")).alias("max_wait_hours"),
    )
