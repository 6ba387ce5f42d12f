"""Loading staged files into the raw tables exactly once.

A staged file is pending while the load history has no successful attempt
for its name.  Pending files are judged by the strict rules, one load per
batch date: one bad record keeps the whole batch out.  Loaded rows are
appended to the raw table, then one attempt per file is appended to the
history, so a rerun sees the files as loaded and adds nothing twice.

Raw rows are written with an extra ``_file_name`` column, which readers
using the declared raw schema never see.  If a run stops after the raw
append but before the history append, the rerun finds those files already
in the raw table by their ``_file_name`` and only records their attempts.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ledgerloom.functions.calendar import ts_ntz_lit
from ledgerloom.schemas import ENTITY_SCHEMAS, LOAD_HISTORY
from ledgerloom.sources.stage_csv import records_of, stored_judgement, with_batch_verdict

LOADED = "LOADED"
LOAD_FAILED = "LOAD_FAILED"


def pending_files(stage: DataFrame, history: DataFrame, entity: str) -> DataFrame:
    """Staged files of ``entity`` without a successful attempt in ``history``.

    The names of loaded files go to the tasks, so that no file's content moves.
    """
    done = history.where(F.col("status") == LOADED).select("file_name")
    return stage.where(F.col("entity") == entity).join(F.broadcast(done), "file_name", "left_anti")


def files_in_raw(spark: SparkSession, raw_target: str, entity: str) -> DataFrame:
    """``file_name`` of each file with rows in the raw table, to find those of an interrupted earlier run."""
    schema = T.StructType(ENTITY_SCHEMAS[entity].fields + [T.StructField("_file_name", T.StringType())])
    try:
        raw = spark.read.schema(schema).parquet(raw_target)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "file_name string")
    return raw.select(F.col("_file_name").alias("file_name")).where("file_name IS NOT NULL").distinct()


@dataclass
class LoadResult:
    rows: DataFrame  # file_name plus the raw columns of every loaded record
    attempts: DataFrame  # the history rows appended by this load


def load_pending(
    spark: SparkSession,
    stage: DataFrame,
    history: DataFrame,
    entity: str,
    raw_target: str,
    history_target: str,
    attempted_at: datetime,
    run_folder: str | None = None,
    unique_files: bool = False,
) -> LoadResult:
    """Appends the records of loadable pending files to ``raw_target`` and logs the attempts.

    ``run_folder`` is a fresh folder for this run; the loaded rows with their
    file names are kept there so the result can be read back.  Without it the
    result's rows come from the stored judgement.  ``unique_files`` says that
    no file name repeats in ``stage``.
    """
    schema = ENTITY_SCHEMAS[entity]
    # one stored judgement feeds the verdicts, the rows and the attempts
    files = with_batch_verdict(stored_judgement(pending_files(stage, history, entity), entity, unique_files))
    loaded = records_of(files.where("batch_ok"), entity).select("file_name", *schema.fieldNames())
    if run_folder:
        loaded.write.mode("errorifexists").parquet(f"{run_folder}/loaded")
        loaded = spark.read.parquet(f"{run_folder}/loaded")
    present = F.broadcast(files_in_raw(spark, raw_target, entity))
    append_raw = loaded.join(present, "file_name", "left_anti").select(*schema.fieldNames(), F.col("file_name").alias("_file_name"))
    append_raw.write.mode("append").option("compression", "zstd").parquet(raw_target)

    first_reason = F.get(F.filter("records", lambda r: r["reason"].isNotNull()), 0)["reason"]
    next_id = history.agg(F.coalesce(F.max("load_id"), F.lit(0))).scalar()
    w = Window.orderBy("file_name")  # one row per pending file of this run
    attempts = files.select(
        "file_name",
        F.lit(entity).alias("entity"),
        ts_ntz_lit(attempted_at).alias("attempted_at"),
        F.when(F.col("batch_ok"), LOADED).otherwise(LOAD_FAILED).alias("status"),
        F.when(F.col("batch_ok"), F.col("n_records")).otherwise(F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.when(~F.col("batch_ok"), F.coalesce(first_reason, F.lit("another file of the batch has a bad record"))).alias("error_message"),
    ).withColumn("load_id", (next_id + F.row_number().over(w)).cast("bigint"))
    attempts = attempts.select(*LOAD_HISTORY.fieldNames())
    attempts.write.mode("append").parquet(history_target)
    return LoadResult(loaded, attempts)
