"""Daily runs, extraction included, on tables that last between runs and survive a stop at any point.

All tables of the runs lie under one root folder.  A step writes into new folders, and one row in the journal then names
them.  Only folders in the journal count, so what a stopped step left behind is never read, and a step
that the journal has is not done again.  The raw tables are the loads in the journal, each with its own folder.
Staging looks at one row at a time, so each load is staged once, and later runs add only their own.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerloom.functions.calendar import timestamp_lit, ts_ntz_lit
from ledgerloom.operators.quality import QualityCheckFailed
from ledgerloom.params import START_DATE, RunParams
from ledgerloom.plans import checks, marts, reports, staging
from ledgerloom.schemas import ENTITY_SCHEMAS, FRESHNESS_LOG, LOAD_HISTORY
from ledgerloom.sources.extract import extract_changed, read_stage_folder, unload_csv
from ledgerloom.sources.loader import LOADED, load_pending
from ledgerloom.sources.publish import TableStore

JOURNAL = "run_date date, step string, folders map<string,string>, counts map<string,bigint>"
REPORT = "run_date date, customers_extracted bigint, orders_extracted bigint, customer_rows bigint, order_rows bigint, failed_checks int, fact_rows bigint"


class LoadStopped(RuntimeError):
    """An extract could not be loaded, so its run goes no further."""


@dataclass
class Done:
    """What a finished step left: folders by table name, and counts."""

    folders: dict[str, str] = field(default_factory=dict)
    counts: dict[str, int] = field(default_factory=dict)


class DailyRuns:
    """The runs of all days under ``root``."""

    def __init__(self, spark: SparkSession, root: str, start_date: date = START_DATE, on_failure: str = "stop"):
        if on_failure not in ("stop", "report"):
            raise ValueError("on_failure must be 'stop' or 'report'")
        self.spark, self.root, self.start_date, self.on_failure = spark, root.rstrip("/"), start_date, on_failure
        self.marts = TableStore(spark, f"{self.root}/marts")
        self.journal = self._read_journal()

    def _read_journal(self) -> dict[tuple[date, str], Done]:
        try:
            # one row per step and run
            rows = self.spark.read.schema(JOURNAL).parquet(f"{self.root}/journal").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = []
        return {(r.run_date, r.step): Done(r.folders, r.counts) for r in rows}

    def _record(self, day: date, step: str, done: Done) -> None:
        row = self.spark.createDataFrame([(day, step, done.folders, done.counts)], JOURNAL)
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/journal")
        self.journal[day, step] = done

    def _new_folder(self, table: str, day: date) -> str:
        return f"{self.root}/{table}/{day}-{uuid.uuid4().hex[:12]}"

    def _stored(self, table: str, schema, until: date) -> DataFrame:
        """The rows of a lasting table that the runs up to ``until`` have added."""
        folders = [done.folders[table] for (day, _), done in sorted(self.journal.items()) if day <= until and table in done.folders]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def raw_table(self, entity: str, until: date = date.max) -> DataFrame:
        return self._stored(f"raw_{entity}", ENTITY_SCHEMAS[entity], until)

    def load_history(self, until: date = date.max) -> DataFrame:
        """One row for each attempt to load a staged file."""
        tables = [self._stored(f"load_history_{entity}", LOAD_HISTORY, until) for entity in ENTITY_SCHEMAS]
        return tables[0].unionByName(tables[1])

    def freshness_log(self, until: date = date.max) -> DataFrame:
        """One row for each run."""
        return self._stored("freshness_log", FRESHNESS_LOG, until)

    def _extract(self, day: date, sources: dict[str, DataFrame]) -> Done:
        """Stages what changed since midnight of the day before, or everything in the first run."""
        done = Done()
        first = not any(step == "load" and earlier < day for earlier, step in self.journal)
        for entity, source in sources.items():
            seen = source.where(F.col("updated_at").isNull() | (F.col("updated_at") < ts_ntz_lit(day + timedelta(days=1))))
            count = Observation()
            changed = extract_changed(seen, day, None if first else 1).observe(count, F.count(F.lit(1)).alias("rows"))
            done.folders[f"stage_{entity}"] = unload_csv(changed, self._new_folder(f"stage_{entity}", day))
            done.counts[entity] = count.get["rows"]
        return done

    def _load(self, day: date) -> Done:
        """Loads each staged file and notes the attempt."""
        done, history = Done(), self.load_history()
        for entity in ENTITY_SCHEMAS:
            folder = self._new_folder(f"loads_{entity}", day)
            stage = read_stage_folder(self.spark, self.journal[day, "extract"].folders[f"stage_{entity}"], entity, day)
            attempted_at = datetime.combine(day, time())
            load_pending(self.spark, stage, history, entity, f"{folder}/rows", f"{folder}/attempts", attempted_at, unique_files=True)
            attempts = self.spark.read.schema(LOAD_HISTORY).parquet(f"{folder}/attempts")
            if not attempts.where(F.col("status") != LOADED).isEmpty():
                raise LoadStopped(f"a staged file of {entity} for {day} has a bad record; see {folder}/attempts")
            done.folders |= {f"raw_{entity}": f"{folder}/rows", f"load_history_{entity}": f"{folder}/attempts"}
            # the next entity's attempts are numbered after these
            history = history.unionByName(attempts)
            done.counts[entity] = attempts.agg(F.coalesce(F.sum("rows_loaded"), F.lit(0))).first()[0]
        return done

    def _store(self, model: DataFrame, table: str, day: date) -> str:
        folder = self._new_folder(table, day)
        model.write.option("compression", "zstd").parquet(folder)
        return folder

    def _staged(self, entity: str, day: date, done: Done) -> DataFrame:
        """The staging model of all loads up to ``day``; those not yet staged since this start date are added to ``done``."""
        stage = {"customers": staging.stg_customers, "orders": staging.stg_orders}[entity]
        loaded_at = datetime.combine(day, time(), timezone.utc)
        known = {name: folder for step in self.journal.values() for name, folder in step.folders.items()}
        folders = []
        for (loaded, step), load in sorted(self.journal.items(), key=lambda item: item[0]):
            if step != "load" or loaded > day:
                continue
            name = f"stg_{entity} of {loaded} since {self.start_date}"
            if name not in known:
                raw = self.spark.read.schema(ENTITY_SCHEMAS[entity]).parquet(load.folders[f"raw_{entity}"])
                known[name] = done.folders[name] = self._store(stage(raw, self.start_date, loaded_at).drop("loaded_at"), f"stg_{entity}", loaded)
            folders.append(known[name])
        return self.spark.read.parquet(*folders).withColumn("loaded_at", timestamp_lit(loaded_at))

    def _build(self, day: date) -> Done:
        """Stores the staging models and new versions of the marts, which readers do not see yet."""
        params = RunParams(self.start_date, day, datetime.combine(day, time(), timezone.utc), str(day))
        done = Done()

        def store(name: str, model: DataFrame) -> DataFrame:
            done.folders[name] = self._store(model, name, day)
            return self.spark.read.parquet(done.folders[name])

        raw = {entity: self.raw_table(entity, day) for entity in ENTITY_SCHEMAS}
        customers, orders = self._staged("customers", day, done), self._staged("orders", day, done)
        store("dim_customers", marts.dim_customers(marts.int_customer_orders(customers, orders)))
        fact = store("fct_orders", marts.fct_orders(orders, customers, params.start_date, params.loaded_at))
        done.counts = {"fact": fact.count(), **{entity: table.count() for entity, table in raw.items()}}
        return done

    def _check(self, day: date) -> Done:
        """Runs all declared checks on what the run built."""
        done, built = Done(), self.journal[day, "build"].folders
        tables = {name: self.spark.read.parquet(built[name]) for name in ("dim_customers", "fct_orders")}
        tables |= {f"stg_{entity}": self._staged(entity, day, done) for entity in ENTITY_SCHEMAS}
        failed = [r for r in checks.quality_report(tables).collect() if not r["passed"]]
        if failed and self.on_failure == "stop":
            raise QualityCheckFailed(f"{len(failed)} checks failed on {day}; its marts are not published")
        done.counts["failed"] = len(failed)
        return done

    def _publish(self, day: date) -> Done:
        """Switches readers to the run's marts."""
        built = self.journal[day, "build"].folders
        self.marts.release({name: built[name] for name in ("fct_orders", "dim_customers")})
        return Done()

    def _log_freshness(self, day: date) -> Done:
        folder = self._new_folder("freshness_log", day)
        fact = self.spark.read.parquet(self.journal[day, "build"].folders["fct_orders"])
        reports.freshness_metrics(fact, "fct_orders", str(day)).write.parquet(folder)
        return Done({"freshness_log": folder})

    def run(self, day: date, customers: DataFrame, orders: DataFrame) -> None:
        """Takes the run of ``day`` from its first unfinished step to its end."""
        steps: dict[str, Callable[[date], Done]] = {
            "extract": lambda d: self._extract(d, {"customers": customers, "orders": orders}),
            "load": self._load,
            "build": self._build,
            "check": self._check,
            "publish": self._publish,
            "freshness": self._log_freshness,
        }
        for step, do in steps.items():
            if (day, step) not in self.journal:
                self._record(day, step, do(day))

    def report(self, days: Iterable[date]) -> DataFrame:
        """One row for each finished run of ``days``."""
        counts = lambda day, step: self.journal[day, step].counts
        rows = [
            (
                day,
                counts(day, "extract")["customers"],
                counts(day, "extract")["orders"],
                counts(day, "build")["customers"],
                counts(day, "build")["orders"],
                counts(day, "check")["failed"],
                counts(day, "build")["fact"],
            )
            for day in days
            if (day, "freshness") in self.journal
        ]
        return self.spark.createDataFrame(rows, REPORT)


def catch_up(
    spark: SparkSession, customers: DataFrame, orders: DataFrame, root: str, days: Iterable[date], start_date: date = START_DATE, on_failure: str = "stop"
) -> DataFrame:
    """Runs all ``days`` in turn over the source tables and reports on them.

    ``root`` is the folder of the lasting tables.  After a stop, the same call goes on with the unfinished step.
    ``on_failure="report"`` publishes the marts of a run even if checks fail.
    """
    days = sorted(set(days))
    runs = DailyRuns(spark, root, start_date, on_failure)
    for day in days:
        runs.run(day, customers, orders)
    return runs.report(days)
