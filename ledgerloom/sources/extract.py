"""Extracting changed rows and unloading them as headerless CSV stage files.

Each record is formatted inside the JVM as one line of text: text fields are
enclosed in double quotes with inner quotes doubled, NULL is an unquoted
``\\N``, numbers are bare, dates are ``YYYY-MM-DD`` and timestamps keep all six
fraction digits.  The text writer ends every record with a line break; quoted
fields may span lines.  Each run writes into a fresh folder, so file names
are never reused, and the files read back through the stage parser give
exactly the extracted rows.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.calendar import ts_ntz_lit
from ledgerloom.schemas import ENTITY_SCHEMAS
from ledgerloom.sources.stage_csv import NULL_TOKEN, load_stage_strict, records_of, stored_judgement


def extract_changed(df: DataFrame, as_of: date, lookback_days: int | None = 1) -> DataFrame:
    """Rows updated since midnight ``lookback_days`` before ``as_of``; no upper bound.

    ``lookback_days=None`` extracts every row (a first run or a rebuild),
    NULL ``updated_at`` included.
    """
    if lookback_days is None:
        return df
    return df.where(F.col("updated_at") >= ts_ntz_lit(as_of - timedelta(days=lookback_days)))


def csv_field(name: str, dtype: T.DataType) -> Column:
    """One column as CSV text: quoted text, bare numbers and dates, unquoted NULL token."""
    c = F.col(name)
    if isinstance(dtype, T.StringType):
        text = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    elif isinstance(dtype, T.TimestampNTZType):
        # the cast knows no time zone, but leaves out trailing zeros of the fraction
        whole, fraction = F.substring_index(c.cast("string"), ".", 1), F.split_part(c.cast("string"), F.lit("."), F.lit(2))
        text = F.concat(whole, F.lit("."), F.rpad(fraction, 6, "0"))
    elif isinstance(dtype, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(NULL_TOKEN))


def csv_lines(df: DataFrame) -> DataFrame:
    """One ``value`` column holding each row as a CSV record without its line break."""
    return df.select(F.concat_ws(",", *[csv_field(f.name, f.dataType) for f in df.schema.fields]).alias("value"))


# Upper bound of records per staged file, so that files stay moderate and
# the loader parses many files in parallel.
MAX_RECORDS_PER_FILE = 5_000


def unload_csv(df: DataFrame, path: str, max_records_per_file: int = MAX_RECORDS_PER_FILE) -> str:
    """Writes ``df`` as headerless CSV text files, packed with gzip, under a new folder ``path``."""
    csv_lines(df).write.mode("errorifexists").option("maxRecordsPerFile", max_records_per_file).option("compression", "gzip").text(path)
    return path


def read_stage_folder(spark: SparkSession, path: str, entity: str, batch_date: date) -> DataFrame:
    """Reads unloaded files back as a stage table: one row per file with its whole content."""
    files = spark.read.text(path, wholetext=True)
    return files.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(entity).alias("entity"),
        F.lit(str(batch_date)).cast("date").alias("batch_date"),
        F.current_timestamp().cast("timestamp_ntz").alias("staged_at"),
        F.col("value").alias("content"),
    ).where(~F.col("file_name").endswith("_SUCCESS"))


class StrictLoadAborted(RuntimeError):
    """A staged file held a bad record, so the whole load adds nothing."""


def read_csv_strict(spark: SparkSession, path: str, entity: str, batch_date: date) -> DataFrame:
    """Reads a folder of staged CSV files by position; one bad record aborts the whole load.

    The files are judged once (an action); when every record is good the
    typed rows are returned, otherwise ``StrictLoadAborted`` names the count.
    """
    files = stored_judgement(read_stage_folder(spark, path, entity, batch_date), entity, unique_files=True)
    bad = files.agg(F.coalesce(F.sum("n_bad"), F.lit(0))).first()[0]
    if bad:
        raise StrictLoadAborted(f"{bad} bad record(s) under {path}; nothing loaded")
    return records_of(files, entity).select(*ENTITY_SCHEMAS[entity].fieldNames())


def round_trip(spark: SparkSession, df: DataFrame, path: str, entity: str, batch_date: date) -> DataFrame:
    """Unloads ``df`` to ``path`` and reads the files back through the strict loader."""
    unload_csv(df, path)
    stage = read_stage_folder(spark, path, entity, batch_date)
    return load_stage_strict(stage, entity).select(*df.columns)
