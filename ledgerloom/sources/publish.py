"""Views, table versions, atomic releases and appends.

A table is stored as immutable version folders.  Publishing appends one row
per table to a release log in a single write, so the tables of one release
switch together and a failed write never touches what readers see: readers
resolve a table through the newest release that names it.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

RELEASES = "_releases"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Exposes a model by name without storing rows."""
    df.createOrReplaceTempView(name)
    return df


def append_rows(df: DataFrame, target: str, columns: Sequence[str] | None = None) -> None:
    """Appends ``df`` (its ``columns`` in that order, matched by name) to a Parquet table."""
    out = df.select(*columns) if columns else df
    out.write.mode("append").parquet(target)


def ensure_namespace(spark: SparkSession, namespace: str, root: str) -> None:
    """Creates the catalog namespace under ``root`` when missing."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{root}/{namespace}.db'")


def publish_table(spark: SparkSession, df: DataFrame, root: str, name: str, namespace: str = "analytics") -> str:
    """Replaces table ``name`` in full: a new version is written, then released.

    Creates the namespace when missing.  A failed write leaves the previous
    version in place.  Returns the new version's path.
    """
    ensure_namespace(spark, namespace, root)
    return TableStore(spark, root, namespace).publish({name: df})[name]


class TableStore:
    """Versioned tables under ``root`` with an append-only release log."""

    def __init__(self, spark: SparkSession, root: str, namespace: str = "analytics"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace

    def write_version(self, df: DataFrame, name: str, writer=None) -> str:
        """Writes a new version folder of ``name`` and returns its path; readers do not see it yet."""
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
        path = f"{self.root}/{name}/v-{stamp}-{uuid.uuid4().hex[:8]}"
        (writer(df) if writer else df.write).mode("errorifexists").parquet(path)
        return path

    def release(self, versions: Mapping[str, str]) -> str:
        """Switches every table in ``versions`` to its new path in one append."""
        release_id = uuid.uuid4().hex
        rows = [(release_id, name, path) for name, path in versions.items()]
        log = self.spark.createDataFrame(rows, "release_id string, table_name string, path string")
        log = log.withColumn("released_at", F.current_timestamp())
        log.coalesce(1).write.mode("append").parquet(f"{self.root}/{RELEASES}")
        self._refresh_views(versions)
        return release_id

    def _refresh_views(self, versions: Mapping[str, str]) -> None:
        try:
            ensure_namespace(self.spark, self.namespace, self.root)
            for name, path in versions.items():
                self.spark.sql(f"CREATE OR REPLACE VIEW {self.namespace}.{name} AS SELECT * FROM parquet.`{path}`")
        except AnalysisException:
            # a catalog without persistent views still has the release log
            pass

    def current_paths(self) -> dict[str, str]:
        try:
            log = self.spark.read.parquet(f"{self.root}/{RELEASES}")
        except AnalysisException:
            return {}
        w = Window.partitionBy("table_name").orderBy(F.col("released_at").desc(), F.col("release_id").desc())
        rows = log.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").collect()
        return {r["table_name"]: r["path"] for r in rows}

    def read(self, name: str) -> DataFrame:
        paths = self.current_paths()
        if name not in paths:
            raise KeyError(f"{name} has no published version")
        return self.spark.read.parquet(paths[name])

    def publish(self, tables: Mapping[str, DataFrame]) -> dict[str, str]:
        """Writes new versions of all ``tables``, then releases them together."""
        versions = {name: self.write_version(df, name) for name, df in tables.items()}
        self.release(versions)
        return versions
