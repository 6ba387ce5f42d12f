"""Customer and order analytics over the models and raw tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import date_lit, month_start, ntz_micros
from ledgerloom.functions.cleaning import normalize_upper
from ledgerloom.functions.segments import spend_segment
from ledgerloom.operators.graph import connected_components, star_edges
from ledgerloom.operators.ranking import with_rank
from ledgerloom.params import AS_OF, COMPLETED
from ledgerloom.plans.marts import CUSTOMER_GROUP
from ledgerloom.session import ensure_checkpoint_dir

MICROS_PER_DAY = 86_400_000_000


def completed(fact: DataFrame) -> DataFrame:
    """Fact rows whose cleaned status is exactly COMPLETED."""
    return fact.where(F.col("order_status") == COMPLETED)


def raw_duplicate_rows(raw_orders: DataFrame) -> DataFrame:
    """Each (order_id, updated_at) stored on more than one row, with its number of copies."""
    return (
        raw_orders.groupBy("order_id", "updated_at")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def orphan_orders_report(stg_orders: DataFrame, stg_customers: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Staged orders without a staged customer, by whether the customer exists raw."""
    orphans = stg_orders.select("order_id", "customer_id").join(
        stg_customers.select("customer_id"), "customer_id", "left_anti"
    )
    known = raw_customers.select("customer_id").distinct().withColumn("_known", F.lit(True))
    labelled = orphans.join(known, "customer_id", "left").withColumn(
        "reason", F.when(F.col("_known"), "customer_filtered").otherwise("customer_unknown")
    )
    return labelled.groupBy("reason").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("order_rows"),
        F.count_distinct("customer_id").alias("customers"),
    )


def shared_email_customers(stg_customers: DataFrame) -> DataFrame:
    """Emails held by at least two distinct staged customers."""
    per_pair = stg_customers.select("email", "customer_id").distinct()
    return (
        per_pair.groupBy("email")
        .agg(F.count(F.lit(1)).alias("customers"), F.min("customer_id").alias("first_customer_id"))
        .where(F.col("customers") >= 2)
    )


def late_arrivals_by_month(raw_orders: DataFrame, late_days: int = 30) -> DataFrame:
    """Per order month: orders, orders with a version ``late_days`` or more after the order date, longest delay."""
    delay = ntz_micros("updated_at") - ntz_micros("order_date")
    rows = raw_orders.where(F.col("order_date").isNotNull()).select(
        month_start("order_date").alias("order_month"),
        "order_id",
        (delay >= F.lit(late_days * MICROS_PER_DAY)).alias("_late"),
        F.floor(delay / F.lit(MICROS_PER_DAY)).alias("_days"),
    )
    return rows.groupBy("order_month").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct(F.when(F.col("_late"), F.col("order_id"))).alias("late_orders"),
        F.max("_days").cast("bigint").alias("max_delay_days"),
    )


def freshness_missing_runs(log: DataFrame, table_name: str = "fct_orders") -> DataFrame:
    """Run days between the first and last logged run with no row or with repeated rows."""
    # a run id that is not a date names no day of the schedule
    rows = log.where(F.col("table_name") == table_name).select(
        F.try_to_date("pipeline_run_id").alias("run_date"), "last_updated_at"
    ).where(F.col("run_date").isNotNull())
    per_day = rows.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("entries"), F.max("last_updated_at").alias("last_logged_at")
    )
    # the span has one row per calendar day, bounded by the logged date range
    span = rows.agg(F.min("run_date").alias("lo"), F.max("run_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("run_date")
    )
    return (
        span.join(per_day, "run_date", "left")
        .select("run_date", F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"), "last_logged_at")
        .where(F.col("entries") != 1)
    )


def customer_cohort_retention(fact: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Active customers per registration-month cohort and months since the cohort month."""
    activity = completed(fact).select(
        "customer_id",
        month_start("customer_registration_date").alias("cohort_month"),
        F.months_between(month_start("order_date"), month_start("customer_registration_date")).cast("int").alias("months_since"),
    )
    active = activity.groupBy("cohort_month", "months_since").agg(
        F.count_distinct("customer_id").alias("active_customers")
    )
    sizes = stg_customers.groupBy(month_start("registration_date").alias("cohort_month")).agg(
        F.count_distinct("customer_id").alias("cohort_size")
    )
    return active.join(sizes, "cohort_month", "left").select(
        "cohort_month", "months_since", "active_customers",
        F.coalesce("cohort_size", F.lit(0)).cast("bigint").alias("cohort_size"),
    )


def segment_migration(stg_customers: DataFrame, stg_orders: DataFrame, cutoff: date = date(2024, 12, 31)) -> DataFrame:
    """Spend segment at ``cutoff`` against the segment now, counted over dimension rows.

    Both dimension builds share the customer groups, so one pass over the
    orders computes both spends and no join between the two builds is needed.
    """
    spend = stg_orders.groupBy("customer_id").agg(
        F.sum(F.when(F.col("order_date") <= date_lit(cutoff), F.col("total_amount"))).alias("_before"),
        F.sum("total_amount").alias("_after"),
    )
    groups = stg_customers.groupBy(*CUSTOMER_GROUP).agg(F.count(F.lit(1)).alias("_m"))
    paired = groups.join(spend, "customer_id", "left")
    return (
        paired.select(
            spend_segment(F.col("_before") * F.col("_m")).alias("segment_before"),
            spend_segment(F.col("_after") * F.col("_m")).alias("segment_after"),
        )
        .groupBy("segment_before", "segment_after")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def customer_rfm_scores(fact: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 from global ranks over customers."""
    per_customer = completed(fact).groupBy("customer_id").agg(
        F.datediff(date_lit(as_of), F.max("order_date")).alias("recency_days"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum("revenue").alias("monetary"),
    )
    # three rank passes read the customer-level table: store it once in the
    # shared checkpoint folder instead of recomputing the fact for each
    ensure_checkpoint_dir(fact.sparkSession)
    per_customer = per_customer.checkpoint(eager=True)
    n = per_customer.agg(F.count(F.lit(1))).scalar()
    ranked = with_rank(per_customer, "recency_days", "_rr", ascending=False)
    ranked = with_rank(ranked, "frequency", "_fr", ascending=True)
    ranked = with_rank(ranked, "monetary", "_mr", ascending=True)

    def score(r: str):
        return (F.lit(1) + F.floor(F.lit(5) * (F.col(r) - 1) / n)).cast("int")

    return ranked.select(
        "customer_id", "recency_days", "frequency", "monetary",
        score("_rr").alias("r_score"), score("_fr").alias("f_score"), score("_mr").alias("m_score"),
    )


def customer_running_revenue(fact: DataFrame) -> DataFrame:
    """Running completed revenue per customer in (order_date, order_id, revenue) order.

    A prefix sum in two levels keeps a heavy customer out of a single task:
    the per-day totals of each customer (one row per customer and day, so at
    most one row per calendar day) are summed by a window per customer, and
    the rows of each customer-day are summed by a window per customer and day.
    """
    rows = completed(fact).select("customer_id", "order_id", "order_date", "revenue").distinct()
    daily = rows.groupBy("customer_id", "order_date").agg(F.sum("revenue").alias("_day_total"))
    before_day = Window.partitionBy("customer_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    offsets = daily.select(
        "customer_id", "order_date", F.coalesce(F.sum("_day_total").over(before_day), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy("customer_id", "order_date").orderBy("order_id", "revenue").rowsBetween(
        Window.unboundedPreceding, 0
    )
    running = rows.withColumn("_within", F.sum("revenue").over(within))
    return running.join(offsets, ["customer_id", "order_date"]).select(
        "customer_id", "order_id", "order_date", "revenue",
        (F.col("_offset") + F.col("_within")).cast("decimal(28,2)").alias("running_revenue"),
    )


def order_interpurchase_gaps(fact: DataFrame) -> DataFrame:
    """Count, mean and longest gap in days between a customer's distinct completed-order dates.

    Dates are made distinct first, so each customer's window holds at most
    one row per calendar day however many orders the customer has.
    """
    days = completed(fact).select("customer_id", "order_date").distinct()
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.select("customer_id", F.datediff("order_date", F.lag("order_date").over(w)).alias("_gap"))
    return (
        gaps.where(F.col("_gap").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("gaps"),
            F.avg("_gap").cast("double").alias("mean_gap_days"),
            F.max("_gap").cast("int").alias("max_gap_days"),
        )
    )


def customer_identity_clusters(raw_customers: DataFrame, min_phone_digits: int = 7) -> DataFrame:
    """Groups customer ids linked by a shared normalised email or phone, directly or through a chain.

    Email: trimmed of spaces and lower-cased, ignored when NULL or without '@'.
    Phone: ASCII digits only, ignored with fewer than ``min_phone_digits``.
    """
    email = F.lower(F.trim("email"))
    phone = F.regexp_replace("phone", "[^0-9]", "")
    ids = raw_customers.select("customer_id")
    by_email = raw_customers.where(email.contains("@")).select("customer_id", F.concat(F.lit("e:"), email).alias("key"))
    by_phone = raw_customers.where(F.length(phone) >= min_phone_digits).select(
        "customer_id", F.concat(F.lit("p:"), phone).alias("key")
    )
    edges = star_edges(by_email.unionByName(by_phone), "customer_id", "key")
    components = connected_components(ids.select(F.col("customer_id").alias("node")), edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("customer_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def stage_load_backlog(stage_files: DataFrame, load_history: DataFrame) -> DataFrame:
    """Per entity and batch: staged files, how many loaded or still pending, failed attempts, last error.

    Shows how far a stopped load is behind.  History rows of files no longer
    staged are ignored; a file staged twice counts once.
    """
    attempts = load_history.groupBy("file_name").agg(
        (F.count_if(F.col("status") == "LOADED") > 0).alias("_loaded"),
        F.count_if(F.col("status") == "LOAD_FAILED").alias("_failures"),
        F.max_by(
            F.when(F.col("status") == "LOAD_FAILED", F.struct("attempted_at", "error_message")),
            F.when(F.col("status") == "LOAD_FAILED", F.col("attempted_at")),
        ).alias("_last_failure"),
    )
    files = stage_files.select("file_name", "entity", "batch_date").distinct()
    per_file = files.join(attempts, "file_name", "left")
    return per_file.groupBy("entity", "batch_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.coalesce("_loaded", F.lit(False))).alias("loaded_files"),
        F.count_if(~F.coalesce("_loaded", F.lit(False))).alias("pending_files"),
        F.coalesce(F.sum("_failures"), F.lit(0)).cast("bigint").alias("failed_attempts"),
        F.max_by(F.col("_last_failure.error_message"), F.col("_last_failure.attempted_at")).alias("last_error"),
    )


def fact_count_drift(log: DataFrame, table_name: str = "fct_orders") -> DataFrame:
    """Day-over-day change of the fact's row count, to catch a run that silently lost rows.

    Per run day the latest logged row counts (greatest ``last_updated_at``,
    NULL oldest, then the greatest count).  ``change_pct`` is NULL when the
    previous count is NULL or 0; ``dropped`` marks a count below the
    previous one.  The log holds one row per run, so the ordering window
    runs over at most one row per calendar day.
    """
    rows = log.where(F.col("table_name") == table_name).select(
        F.try_to_date("pipeline_run_id").alias("run_date"), "last_updated_at", "record_count"
    ).where(F.col("run_date").isNotNull())
    latest = rows.groupBy("run_date").agg(F.max(F.struct("last_updated_at", "record_count")).alias("_v"))
    w = Window.orderBy("run_date")
    counted = latest.select("run_date", F.col("_v.record_count").alias("record_count"))
    previous = F.lag("record_count").over(w)
    return counted.select(
        "run_date",
        "record_count",
        previous.alias("previous_count"),
        (F.col("record_count") - previous).alias("change"),
        F.when(previous != 0, (F.col("record_count") - previous) / previous).alias("change_pct"),
        (F.col("record_count") < previous).alias("dropped"),
    )


def dimension_count_drift(log: DataFrame, table_name: str = "dim_customers") -> DataFrame:
    """Change of a dimension's row count from each run day in the log to the next, however far apart.

    The row logged last counts for its run day.  Run ids that are no dates are left out.  The log holds one
    row per run, so the ordering window runs over at most one row per calendar day.
    """
    is_day = F.col("pipeline_run_id").rlike(r"^\d{4}-\d{2}-\d{2}$")
    rows = log.where(F.col("table_name") == table_name).select(
        F.when(is_day, F.try_to_date("pipeline_run_id")).alias("run_date"), "logged_at", "record_count"
    )
    latest = rows.where("run_date IS NOT NULL").groupBy("run_date").agg(F.max(F.struct("logged_at", "record_count")).alias("last"))
    in_time = Window.orderBy("run_date")
    counted = latest.select("run_date", F.col("last.record_count").alias("record_count"))
    counted = counted.withColumns({"previous_run_date": F.lag("run_date").over(in_time), "previous_count": F.lag("record_count").over(in_time)})
    change = F.col("record_count") - F.col("previous_count")
    return counted.select(
        "*",
        change.alias("change"),
        F.when(F.col("previous_count") != 0, change / F.col("previous_count")).alias("change_ratio"),
        F.coalesce(change < 0, F.lit(False)).alias("dropped"),
    )


# The order statuses the source system knows, as they read after cleaning.
KNOWN_STATUSES = ("COMPLETED", "CANCELLED", "PENDING", "SHIPPED", "REFUNDED")


def order_status_spellings(raw_orders: DataFrame) -> DataFrame:
    """Each raw status spelling with its cleaned form, row count and whether it is a known status.

    Reports and checks count only exact cleaned statuses, so spellings that
    clean to something unknown ('CANCELED', a trailing tab) silently drop
    out of completed and cancelled amounts; this shows how many rows do.
    """
    counts = raw_orders.groupBy(F.col("order_status").alias("raw_status")).agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.count_distinct("order_id").alias("orders"),
    )
    cleaned = normalize_upper("raw_status")
    return counts.select(
        "raw_status",
        cleaned.alias("cleaned_status"),
        "order_rows",
        "orders",
        F.coalesce(cleaned.isin(*KNOWN_STATUSES), F.lit(False)).alias("known"),
    )
