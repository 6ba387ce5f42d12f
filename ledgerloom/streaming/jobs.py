"""Streaming jobs: file ingestion, repeat removal, and continuously revised aggregates.

Every job writes through a checkpoint folder, so a stopped query resumes from
its saved offsets and state.  Results with revisions are kept as append-only
change logs: every attempt of a micro-batch writes a new folder stamped with
its write time, and readers take each key's row from the newest batch and,
within it, the newest attempt.  A retried batch replays the same offsets and
state, so its rows are the same and nothing is ever deleted or duplicated.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.schemas import ENTITY_SCHEMAS, RAW_ORDERS, STAGE_FILES
from ledgerloom.sources import stage_csv
from ledgerloom.streaming.order_state import DEFAULT_BUCKETS, cents_to_money, order_deltas


def _run(query_builder, checkpoint: str, trigger_once: bool = True):
    """Starts the query; by default it processes everything available, then returns.

    Each call resumes from ``checkpoint``, so calling again after new files
    land processes only those files.
    """
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    q = writer.start()
    if trigger_once:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q


def stage_file_records(stream: DataFrame, entity: str = "orders") -> DataFrame:
    """Records of staged files as they arrive: each file name once; a file with a bad record adds nothing."""
    files = stage_csv.judged_files(stream, entity).where(F.col("n_bad") == 0)
    return stage_csv.records_of(files, entity).select(*ENTITY_SCHEMAS[entity].fieldNames())


def stream_load_stage_files(spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Appends records of newly arrived stage files to ``target``; returns the target table."""
    reader = spark.readStream.schema(STAGE_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = stage_file_records(reader.parquet(source))
    _run(rows.writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint)
    return spark.read.schema(ENTITY_SCHEMAS["orders"]).parquet(target)


def load_raw(spark: SparkSession, stage_folder: str, target: str, checkpoint: str, entity: str = "orders") -> DataFrame:
    """Appends staged CSV files of a stage folder to the raw table, each file once.

    The streaming file source remembers every file it has taken, so a rerun
    after new files land loads only those; a file with a bad record adds no
    rows.  Returns the raw table.
    """
    files = spark.readStream.format("text").option("wholetext", True).load(stage_folder)
    stage = files.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(entity).alias("entity"),
        F.current_date().alias("batch_date"),
        F.current_timestamp().cast("timestamp_ntz").alias("staged_at"),
        F.col("value").alias("content"),
    )
    rows = stage_file_records(stage, entity)
    _run(rows.writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint)
    return spark.read.schema(ENTITY_SCHEMAS[entity]).parquet(target)


def stream_dedup_orders(spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Appends each distinct (order_id, updated_at) once to ``target``, however late it comes."""
    reader = spark.readStream.schema(RAW_ORDERS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    unique = reader.parquet(source).dropDuplicates(["order_id", "updated_at"])
    _run(unique.writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint)
    return spark.read.schema(RAW_ORDERS).parquet(target)


def _changelog_sink(target: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex[:12]
        stamped = batch.withColumns(
            {"_batch": F.lit(batch_id).cast("long"), "_written": F.lit(time.time_ns()).cast("long")}
        )
        stamped.write.mode("errorifexists").parquet(f"{target}/batch-{batch_id:012d}-{attempt}")

    return write


def read_changelog(spark: SparkSession, target: str, keys: list[str]) -> DataFrame:
    """The newest row per key of a change log written by the revised-aggregate jobs."""
    log = spark.read.option("recursiveFileLookup", "true").parquet(target)
    values = [c for c in log.columns if c not in keys and c not in ("_batch", "_written")]
    newest = log.groupBy(*keys).agg(F.max(F.struct("_batch", "_written", *values)).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _revised_aggregate(
    spark: SparkSession,
    source: str,
    keys: list[str],
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None,
    state_buckets: int,
) -> DataFrame:
    reader = spark.readStream.schema(RAW_ORDERS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    deltas = order_deltas(reader.parquet(source), buckets=state_buckets)
    sums = deltas.groupBy(*keys).agg(
        F.sum("d_orders").alias("n_orders"),
        F.sum("d_completed").alias("n_completed"),
        F.sum("d_cents").alias("cents"),
        F.sum("d_completed_cents").alias("completed_cents"),
    )
    _run(sums.writeStream.outputMode("update").foreachBatch(_changelog_sink(target)), checkpoint)
    return read_changelog(spark, target, keys)


def stream_daily_revenue(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    state_buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Completed orders and revenue per order date from each order's newest version."""
    state = _revised_aggregate(spark, source, ["order_date"], target, checkpoint, max_files_per_trigger, state_buckets)
    return state.where(F.col("n_completed") > 0).select(
        "order_date",
        F.col("n_completed").cast("bigint").alias("completed_orders"),
        cents_to_money(F.col("completed_cents")).alias("revenue"),
    )


def stream_customer_metrics(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    state_buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Orders, completed orders, spend and latest order date per customer from newest versions."""
    state = _revised_aggregate(
        spark, source, ["customer_id", "order_date"], target, checkpoint, max_files_per_trigger, state_buckets
    )
    live = state.where(F.col("n_orders") > 0)
    return live.groupBy("customer_id").agg(
        F.sum("n_orders").cast("bigint").alias("orders"),
        F.sum("n_completed").cast("bigint").alias("completed_orders"),
        cents_to_money(F.sum("cents")).alias("total_spent"),
        F.max("order_date").alias("last_order_date"),
    )
