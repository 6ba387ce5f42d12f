"""Scanning stored tables.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Raw tables are read with their declared schema so that types never depend on
inference.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.schemas import RAW_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads ``name`` from ``data_dir`` with its declared schema when it has one."""
    reader = spark.read
    schema = RAW_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def scan_table(spark: SparkSession, source: str, columns: Sequence[str] | str = "*", data_dir: str | None = None) -> DataFrame:
    """Reads a catalog table or, with ``data_dir``, a stored table, keeping ``columns``."""
    df = read_table(spark, data_dir, source) if data_dir else spark.table(source)
    return df if columns == "*" else df.select(*columns)


def stream_glob(path: str) -> str:
    """A glob that names exactly ``path`` for the streaming file source.

    The streaming file source lists directories; a single Parquet file is
    named through a one-character class on its last letter.
    """
    return f"{path[:-1]}[{path[-1]}]"
