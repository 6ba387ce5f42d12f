"""The declared checks of the staging and mart models, and the check report.

Thirteen checks run after staging and five after the marts.  The report has
one row per check: model, column_name, check_name, failures, passed.  It can
be limited to a layer, a model or a check name; only the selected checks are
computed.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators import quality as q
from ledgerloom.params import AMOUNT_MAX, AMOUNT_MIN

REPORT_COLUMNS = ["model", "column_name", "check_name", "failures", "passed"]


@dataclass(frozen=True)
class Check:
    layer: str
    model: str
    column: str
    name: str
    parent: tuple[str, str] | None = None  # (model, column) for relationships


# The declared checks, in report order: 13 on staging, then 5 on the marts.
DECLARED_CHECKS = (
    Check("staging", "stg_customers", "customer_id", "unique"),
    Check("staging", "stg_customers", "customer_id", "not_null"),
    Check("staging", "stg_customers", "email", "not_null"),
    Check("staging", "stg_customers", "email", "unique"),
    Check("staging", "stg_customers", "email", "valid_email"),
    Check("staging", "stg_customers", "registration_date", "not_null"),
    Check("staging", "stg_orders", "order_id", "unique"),
    Check("staging", "stg_orders", "order_id", "not_null"),
    Check("staging", "stg_orders", "customer_id", "not_null"),
    Check("staging", "stg_orders", "customer_id", "relationships", ("stg_customers", "customer_id")),
    Check("staging", "stg_orders", "total_amount", "not_null"),
    Check("staging", "stg_orders", "total_amount", "range"),
    Check("staging", "stg_orders", "total_amount", "non_negative"),
    Check("marts", "fct_orders", "order_id", "unique"),
    Check("marts", "fct_orders", "order_id", "not_null"),
    Check("marts", "fct_orders", "revenue", "not_null"),
    Check("marts", "dim_customers", "customer_id", "unique"),
    Check("marts", "dim_customers", "customer_id", "not_null"),
)

ROW_CHECKS = {"not_null", "valid_email", "range", "non_negative"}


def _row_failure(check: Check) -> Column:
    if check.name == "not_null":
        return q.not_null_failures(check.column)
    if check.name == "valid_email":
        return q.valid_email_failures(check.column)
    if check.name == "range":
        return q.range_failures(check.column, AMOUNT_MIN, AMOUNT_MAX)
    if check.name == "non_negative":
        return q.non_negative_failures(check.column)
    raise ValueError(check.name)


def select_checks(layer: str | None = None, model: str | None = None, check_name: str | None = None) -> list[tuple[int, Check]]:
    """The declared checks matching the selection, with their report positions."""
    return [
        (i, c)
        for i, c in enumerate(DECLARED_CHECKS)
        if (layer is None or c.layer == layer)
        and (model is None or c.model == model)
        and (check_name is None or c.name == check_name)
    ]


def quality_report(
    tables: Mapping[str, DataFrame],
    layer: str | None = None,
    model: str | None = None,
    check_name: str | None = None,
) -> DataFrame:
    """Failure counts of the selected declared checks over ``tables`` (model name to DataFrame)."""
    selected = select_checks(layer, model, check_name)
    if not selected:
        raise ValueError("no declared check matches the selection")
    parts: list[DataFrame] = []

    def labelled(df: DataFrame, pos: int, check: Check) -> DataFrame:
        return df.select(
            F.lit(pos).alias("_pos"),
            F.lit(check.model).alias("model"),
            F.lit(check.column).alias("column_name"),
            F.lit(check.name).alias("check_name"),
            F.col("failures").cast("bigint").alias("failures"),
        )

    # Row-level checks: one aggregation per model, unpivoted to one row per check.
    by_model: dict[str, list[tuple[int, Check]]] = {}
    for pos, check in selected:
        if check.name in ROW_CHECKS:
            by_model.setdefault(check.model, []).append((pos, check))
    for model_name, checks in by_model.items():
        counts = tables[model_name].agg(*[_row_failure(c).alias(f"c{pos}") for pos, c in checks])
        args = []
        for pos, c in checks:
            args += [F.lit(pos), F.lit(c.model), F.lit(c.column), F.lit(c.name), F.col(f"c{pos}").cast("bigint")]
        parts.append(
            counts.select(
                F.stack(F.lit(len(checks)), *args).alias("_pos", "model", "column_name", "check_name", "failures")
            )
        )
    for pos, check in selected:
        if check.name == "unique":
            parts.append(labelled(q.unique_failures(tables[check.model], check.column), pos, check))
        elif check.name == "relationships":
            parent_model, parent_col = check.parent
            parts.append(
                labelled(
                    q.relationship_failures(tables[check.model], check.column, tables[parent_model], parent_col),
                    pos,
                    check,
                )
            )
    report = reduce(DataFrame.unionByName, parts)
    return (
        report.withColumn("passed", F.col("failures") == 0)
        .orderBy("_pos")
        .select(*REPORT_COLUMNS)
    )


def assert_passed(report: DataFrame) -> list:
    """Collects the report (at most 18 rows) and raises when any check failed."""
    return raise_if_failed(report.collect())


def raise_if_failed(rows: list) -> list:
    """Raises ``QualityCheckFailed`` naming every failed check of collected report rows."""
    failed = [r for r in rows if not r["passed"]]
    if failed:
        names = ", ".join(f"{r['model']}.{r['column_name']} {r['check_name']} ({r['failures']})" for r in failed)
        raise q.QualityCheckFailed(f"{len(failed)} check(s) failed: {names}")
    return rows
