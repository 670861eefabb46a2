"""End-to-end pipelines: build and report on all orders, or publish validated orders only."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from ordermill.errors import FailedChecksError
from ordermill.models.catalog import LAYERS, MART_TABLES, RAW, Relations
from ordermill.models.raw import orders_raw
from ordermill.operators.audit import add_row_hash, require_columns, require_non_empty
from ordermill.plans.build import (
    DEFAULT_OPTIONS,
    BuildOptions,
    build_models,
    open_models,
    store_report,
)
from ordermill.plans.load import RunOutcome, Runs, load_runs
from ordermill.quality.checks import Suite
from ordermill.quality.defects import add_quarantine_reason
from ordermill.quality.report import has_errors, run_checks
from ordermill.quality.suites import ALL_CHECKS
from ordermill.session import map_concurrently
from ordermill.storage.warehouse import Warehouse


class PipelineRun(NamedTuple):
    """Pipeline result: the load outcomes, the stored relations and the stored quality report."""

    outcomes: list[RunOutcome]
    relations: Relations
    report: DataFrame


def run_pipeline(
    warehouse: Warehouse,
    runs: Runs,
    suite: Suite = ALL_CHECKS,
    options: BuildOptions = DEFAULT_OPTIONS,
) -> PipelineRun:
    """Load full extracts, build all models from the latest accepted one, and run the checks.

    Failed checks are reported but do not stop the pipeline. Every step replaces its output
    atomically, so the job is safe to rerun after an interruption at any point.
    """
    outcomes = load_runs(warehouse, runs)
    relations = build_models(warehouse, options)
    report = store_report(warehouse, run_checks(relations, suite))
    return PipelineRun(outcomes, relations, report)


def quarantine_orders(
    warehouse: Warehouse, extract: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Store the raw rows and split them into ``accepted_orders`` and ``quarantined_orders``."""
    classified_table = warehouse.table("raw", "judged_orders")
    classified_table.replace(
        add_row_hash(add_quarantine_reason(require_columns(extract)))
    )
    accepted_sql = (
        f"SELECT * EXCEPT (reason) FROM {classified_table.name} WHERE reason IS NULL"
    )
    quarantined_sql = f"SELECT * FROM {classified_table.name} WHERE reason IS NOT NULL"
    return (
        warehouse.create_view("raw", "accepted_orders", accepted_sql),
        warehouse.create_view("raw", "quarantined_orders", quarantined_sql),
    )


def build_and_publish_validated(
    warehouse: Warehouse,
    extract: DataFrame,
    loaded_at: datetime | None = None,
    suite: Suite = ALL_CHECKS,
) -> Relations:
    """Quarantine invalid orders, build models from the rest, and publish if checks find no errors.

    Follows write-audit-publish: tables are written and checked as drafts, so readers never see a
    failing version. Published models are never replaced by empty ones.
    """
    accepted, _ = quarantine_orders(warehouse, extract)
    raw_table = warehouse.table("raw", RAW)
    if raw_table.exists():
        require_non_empty(accepted)
    drafts = {RAW: raw_table.write(orders_raw(accepted, loaded_at))}
    relations = Relations({RAW: drafts[RAW].rows})
    # Every row with a null or duplicate order id has been quarantined.
    relations.has_unique_order_ids = True

    def write_draft(name: str) -> None:
        drafts[name] = warehouse.table(LAYERS[name], name).write(relations[name])
        relations[name] = drafts[name].rows

    map_concurrently(warehouse.spark, write_draft, MART_TABLES)
    if has_errors(store_report(warehouse, run_checks(relations, suite))):
        for draft in drafts.values():
            draft.folder.remove()
        raise FailedChecksError(f"see {warehouse.name('quality', 'quality_report')}")
    for name, draft in drafts.items():
        warehouse.table(LAYERS[name], name).commit(draft)
    return open_models(warehouse)
