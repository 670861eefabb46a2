"""Build the models from the stored raw table, optionally running quality checks between steps."""

from collections import Counter
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from ordermill.models.catalog import LAYERS, MART_TABLES, MODELS, RAW, Relations
from ordermill.operators.partitions import cluster_by
from ordermill.quality.checks import RowCheck, Suite
from ordermill.quality.report import REPORT_SCHEMA, run_checks
from ordermill.quality.suites import ALL_CHECKS
from ordermill.session import create_local_dataframe, map_concurrently, union_all
from ordermill.storage.warehouse import Warehouse

# Each step depends only on earlier steps, so the models within a step are built concurrently.
BUILD_STEPS = (
    ("stg_customers", "stg_orders"),
    ("stg_order_items",),
    ("dim_customer", "fct_order_item"),
    ("fct_order", "agg_weekly_product_sales"),
)
# Both facts derive from the staged orders, so they can share a step when no checks run in between.
_UNCHECKED_STEPS = (*BUILD_STEPS[:2], MART_TABLES, ("agg_weekly_product_sales",))
SUMMARY_SCHEMA = "relation string, status string, row_count bigint, error_checks bigint, warn_checks bigint"
# Evaluated with a relation's row checks to get its row count without an extra scan.
_ROW_COUNT = RowCheck("row_count", "", "true")


class BuildOptions(NamedTuple):
    """Options for building the models.

    With ``strict``, an unparseable quantity or price fails the build at the line fact.
    ``cluster_by_date`` adds one shuffle per fact table so that date range queries can skip data.
    """

    strict: bool = False
    cluster_by_date: bool = False


DEFAULT_OPTIONS = BuildOptions()


class CheckedBuildResult(NamedTuple):
    """One ``summary`` row per relation, and one ``report`` row per check that was run."""

    summary: DataFrame
    report: DataFrame
    passed: bool


def materialize(
    warehouse: Warehouse, relations: Relations, name: str, cluster_by_date: bool = False
) -> DataFrame:
    """Create or replace one model and update ``relations`` with the stored version.

    A table is derived from ``relations``. A view reads the stored versions of its inputs.
    """
    model = MODELS[name]
    if model.view:
        inputs = (warehouse.name(LAYERS[source], source) for source in model.inputs)
        relations[name] = warehouse.create_view(model.layer, name, model.view(*inputs))
    else:
        df = relations.derive(name)
        if cluster_by_date and model.date_column:
            df = cluster_by(df, model.date_column)
        relations[name] = warehouse.table(model.layer, name).replace(df)
    return relations[name]


def read_model(warehouse: Warehouse, name: str) -> DataFrame:
    """Read the raw table or a built model by its logical name."""
    return warehouse.read(LAYERS[name], name)


def open_models(warehouse: Warehouse) -> Relations:
    """Register the relations of a previous build in this session's catalog and return them."""
    tables = {
        name: warehouse.table(LAYERS[name], name).read() for name in (RAW, *MART_TABLES)
    }
    relations = Relations(tables)
    for name in MODELS:
        if name not in tables:
            materialize(warehouse, relations, name)
    return relations


def build_models(
    warehouse: Warehouse, options: BuildOptions = DEFAULT_OPTIONS
) -> Relations:
    """Build and store the models. Rerun to complete an interrupted build."""
    relations = Relations({RAW: warehouse.table("raw", RAW).read()})
    for step in BUILD_STEPS if options.strict else _UNCHECKED_STEPS:
        _build_step(warehouse, relations, step, options)
    return relations


def build_mart_tables(warehouse: Warehouse, relations: Relations) -> Relations:
    """Materialize only the three star schema tables. Their inputs need not be materialized."""
    _build_step(warehouse, relations, MART_TABLES, DEFAULT_OPTIONS)
    return relations


def list_relations(warehouse: Warehouse) -> DataFrame:
    """List the layer, kind (table or view) and row count of each relation in the catalog."""

    def describe_relation(name: str, layer: str) -> DataFrame:
        entry = warehouse.spark.catalog.getTable(warehouse.name(layer, name))
        kind = "view" if entry.tableType == "VIEW" else "table"
        labels = (f"'{name}' AS relation", f"'{layer}' AS layer", f"'{kind}' AS kind")
        return read_model(warehouse, name).selectExpr(*labels, "count(*) AS row_count")

    return union_all(describe_relation(name, layer) for name, layer in LAYERS.items())


def store_report(warehouse: Warehouse, report: DataFrame) -> DataFrame:
    """Overwrite the ``quality_report`` table with ``report`` and return the stored version."""
    return warehouse.table("quality", "quality_report").replace(
        report.hint("rebalance")
    )


def run_checked_build(
    warehouse: Warehouse,
    suite: Suite = ALL_CHECKS,
    options: BuildOptions = DEFAULT_OPTIONS,
) -> CheckedBuildResult:
    """Build and check step by step, skipping everything downstream of a failed check.

    A skipped relation keeps its stored version. Warnings do not block downstream models.
    """
    relations = Relations({RAW: warehouse.table("raw", RAW).read()})
    results = _run_step_checks(relations, [RAW], suite, set())
    skipped: set[str] = set()
    for step in BUILD_STEPS:
        blocked = skipped | {result.relation for result in results if _is_error(result)}
        skipped |= {name for name in step if blocked.intersection(MODELS[name].inputs)}
        if ready := [name for name in step if name not in skipped]:
            _build_step(warehouse, relations, ready, options)
            results += _run_step_checks(relations, ready, suite, skipped)
        relations.has_unique_order_ids = _order_id_checks_passed(results)

    # A check may read a model that was skipped in a later step; discard its result.
    discarded_checks = {
        (name, check.check_type, check.column_name)
        for name, checks in suite.items()
        for check in checks
        if skipped.intersection(check.also_reads)
    }
    row_counts = {row.relation: row.failures for row in results if _is_row_count(row)}
    results = [
        row
        for row in results
        if not _is_row_count(row) and row[:3] not in discarded_checks
    ]
    summary = [
        _summarize_relation(name, row_counts.get(name), results) for name in LAYERS
    ]
    return CheckedBuildResult(
        create_local_dataframe(warehouse.spark, summary, SUMMARY_SCHEMA),
        store_report(
            warehouse, create_local_dataframe(warehouse.spark, results, REPORT_SCHEMA)
        ),
        passed=not any(map(_is_error, results)),
    )


def _build_step(
    warehouse: Warehouse,
    relations: Relations,
    names: Sequence[str],
    options: BuildOptions,
) -> None:
    relations.strict = options.strict
    build = partial(
        materialize, warehouse, relations, cluster_by_date=options.cluster_by_date
    )
    map_concurrently(warehouse.spark, build, names)


def _run_step_checks(
    relations: Relations, names: Sequence[str], suite: Suite, skipped: set[str]
) -> list[Row]:
    """Run a step's checks, collecting one small row per check regardless of relation size."""
    runnable = {
        name: [
            _ROW_COUNT,
            *(c for c in suite.get(name, ()) if skipped.isdisjoint(c.also_reads)),
        ]
        for name in names
    }
    return run_checks(relations, runnable).collect()


def _order_id_checks_passed(results: list[Row]) -> bool:
    passed = {result[:3] for result in results if result.status == "pass"}
    return passed >= {
        ("stg_orders", "unique", "order_id"),
        ("stg_orders", "not_null", "order_id"),
    }


def _is_row_count(result: Row) -> bool:
    return result.check_type == _ROW_COUNT.check_type


def _is_error(result: Row) -> bool:
    return result.status == "error" and not _is_row_count(result)


def _summarize_relation(name: str, row_count: int | None, results: list[Row]) -> tuple:
    if row_count is None:
        return name, "skipped", None, None, None
    statuses = Counter(result.status for result in results if result.relation == name)
    status = (
        "failed" if statuses["error"] else "warned" if statuses["warn"] else "passed"
    )
    return name, status, row_count, statuses["error"], statuses["warn"]
