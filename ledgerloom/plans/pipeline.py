"""The daily run: load, stage, check, build intermediate and marts, check, log freshness.

Each step runs only if every earlier step succeeded; the result has one row
per step with status 'succeeded', 'failed' or 'skipped'.  Staged frames are
written once to the run folder and read back, so the checks and the marts
read stored rows instead of re-deriving staging from the raw tables, and
the lineage is cut at the layer boundary.  Marts are written as new versions,
checked, and only then released to readers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.quality import QualityCheckFailed
from ledgerloom.operators.versions import latest_customer_versions, latest_order_versions
from ledgerloom.params import DEFAULT_PARAMS, RunParams
from ledgerloom.plans import checks, marts, reports, staging
from ledgerloom.schemas import ENTITY_SCHEMAS
from ledgerloom.sources.loader import load_pending
from ledgerloom.sources.publish import TableStore, append_rows, publish_view

STEPS = ("load", "staging", "test_staging", "intermediate", "marts", "test_marts", "freshness")
LAYERS = {
    "load": ("load",),
    "staging": ("staging", "test_staging"),
    "intermediate": ("intermediate",),
    "marts": ("marts", "test_marts"),
    "freshness": ("freshness",),
}


class LoadAborted(RuntimeError):
    """A staged batch had a bad record and was kept out."""


def run_daily(
    spark: SparkSession,
    raw_customers_path: Sequence[str],
    raw_orders_path: Sequence[str],
    stage: DataFrame,
    history: DataFrame,
    freshness_log_path: str,
    run_folder: str,
    params: RunParams = DEFAULT_PARAMS,
    layers: Sequence[str] | None = None,
    latest_only: bool = False,
    on_failure: str = "stop",
) -> DataFrame:
    """Runs the selected layers (all by default) and returns the step report.

    Raw tables are lists of Parquet paths; loads append to the last path of
    each list.  The freshness log is appended at ``freshness_log_path``.
    A layer run alone reads what earlier layers stored in ``run_folder``
    (the staged tables, the released marts), so a later layer can be rerun
    on its own after an earlier run of the same folder.

    ``latest_only`` stages only the newest version of each order and
    customer, so repeated extracts do not fail the uniqueness checks.
    ``on_failure="report"`` records a failed check step as 'failed' but lets
    later steps run (marts are then released even though checks failed);
    the default ``"stop"`` skips every later step.
    """
    if on_failure not in ("stop", "report"):
        raise ValueError("on_failure must be 'stop' or 'report'")
    selected = set(STEPS) if layers is None else {s for layer in layers for s in LAYERS[layer]}
    store = TableStore(spark, f"{run_folder}/marts")
    statuses: list[tuple[str, int, str]] = []
    failed = False

    def raw(paths: Sequence[str], entity: str) -> DataFrame:
        df = spark.read.schema(ENTITY_SCHEMAS[entity]).parquet(*paths)
        if not latest_only:
            return df
        return latest_customer_versions(df) if entity == "customers" else latest_order_versions(df)

    state: dict[str, DataFrame] = {}
    mart_paths: dict[str, str] = {}
    for entity, paths in (("customers", raw_customers_path), ("orders", raw_orders_path)):
        # the append target exists from the start, empty until a load adds rows
        spark.createDataFrame([], ENTITY_SCHEMAS[entity]).write.mode("append").parquet(paths[-1])

    def do(step: str) -> None:
        if step == "load":
            attempted, aborted = history, []
            for entity, paths in (("customers", raw_customers_path), ("orders", raw_orders_path)):
                result = load_pending(
                    spark, stage, attempted, entity, raw_target=paths[-1],
                    history_target=f"{run_folder}/load_history", attempted_at=params.loaded_at.replace(tzinfo=None),
                )
                # the next entity's attempts are numbered after these
                attempted = attempted.unionByName(result.attempts)
                if result.attempts.where("status <> 'LOADED'").count() > 0:
                    aborted.append(entity)
            if aborted:
                raise LoadAborted(f"a batch of staged {' and '.join(aborted)} had a bad record")
        elif step == "staging":
            c = staging.stg_customers(raw(raw_customers_path, "customers"), params.start_date, params.loaded_at)
            o = staging.stg_orders(raw(raw_orders_path, "orders"), params.start_date, params.loaded_at)
            for name, df in (("stg_customers", c), ("stg_orders", o)):
                df.write.mode("errorifexists").parquet(f"{run_folder}/{name}")
                state[name] = publish_view(spark.read.parquet(f"{run_folder}/{name}"), name)
        elif step == "test_staging":
            checks.assert_passed(checks.quality_report(_staged(spark, run_folder, state), layer="staging"))
        elif step == "intermediate":
            t = _staged(spark, run_folder, state)
            state["int_customer_orders"] = publish_view(
                marts.int_customer_orders(t["stg_customers"], t["stg_orders"]), "int_customer_orders"
            )
        elif step == "marts":
            t = _staged(spark, run_folder, state)
            metrics = state.get("int_customer_orders")
            if metrics is None:
                metrics = marts.int_customer_orders(t["stg_customers"], t["stg_orders"])
            dim = marts.dim_customers(metrics)
            fct = marts.fct_orders(t["stg_orders"], t["stg_customers"], params.start_date, params.loaded_at)
            mart_paths["fct_orders"] = store.write_version(fct, "fct_orders")
            mart_paths["dim_customers"] = store.write_version(dim, "dim_customers")
        elif step == "test_marts":
            paths = mart_paths or store.current_paths()
            tables = {name: spark.read.parquet(p) for name, p in paths.items()}
            rows = checks.quality_report(tables, layer="marts").collect()
            if on_failure == "report" or all(r["passed"] for r in rows):
                store.release(paths)
            checks.raise_if_failed(rows)
        elif step == "freshness":
            fact = store.read("fct_orders")
            row = reports.freshness_metrics(fact, "fct_orders", params.run_id)
            append_rows(row, freshness_log_path, ["table_name", "last_updated_at", "record_count", "pipeline_run_id"])

    for position, step in enumerate(STEPS, start=1):
        if step not in selected:
            continue
        if failed:
            statuses.append((step, position, "skipped"))
            continue
        try:
            do(step)
            statuses.append((step, position, "succeeded"))
        except (QualityCheckFailed, LoadAborted):
            statuses.append((step, position, "failed"))
            failed = on_failure == "stop"
    return spark.createDataFrame(statuses, "step string, position int, status string")


def _staged(spark: SparkSession, run_folder: str, state: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        name: state.get(name) if name in state else spark.read.parquet(f"{run_folder}/{name}")
        for name in ("stg_customers", "stg_orders")
    }
