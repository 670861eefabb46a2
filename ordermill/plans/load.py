"""Load full extracts into the raw table atomically.

Each run is validated in two passes: its files while the staging table is written, then its items
and row count while they are parsed into an uncommitted snapshot of the raw table. Only a valid run
replaces the raw table and has its staging table dropped. Otherwise the staging table is kept, since
its unparsed items show what went wrong.
"""

import logging
from collections.abc import Callable, Mapping
from datetime import UTC, datetime
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ordermill.functions.dates import from_micros, to_micros
from ordermill.functions.sql import to_aliased_columns
from ordermill.models.catalog import RAW
from ordermill.models.raw import RAW_COLUMNS, orders_raw
from ordermill.operators.audit import (
    add_loaded_at,
    audit,
    parse_items,
    require_non_empty,
)
from ordermill.schemas import ORDER_COLUMNS, ORDER_SCHEMA
from ordermill.session import (
    MAX_CONCURRENT_JOBS,
    create_local_dataframe,
    map_concurrently,
)
from ordermill.sources.downloads import FILE_DEFECTS, extract_records
from ordermill.storage.tables import Draft, StagingTable
from ordermill.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Maps each run's timestamp to its records, as returned by ``extract_records``.
type Runs = Mapping[datetime, DataFrame]

# Metrics observed while a run's staging table is written, and while it is read back.
_FILE_VALIDATION_AGGS = {
    "defect": f"""
        CASE {" ".join(f"WHEN any(defect = '{name}') THEN '{name}'" for name in FILE_DEFECTS)}
             WHEN count_if(is_record) = 0 THEN 'no_rows' END""",
    "records": "count_if(is_record)",
}
_STAGING_VALIDATION_AGGS = {
    "records": "count(*)",
    "malformed": "count_if(trim(order_items_raw) != '')",
}
OUTCOME_SCHEMA = """
    run_at timestamp, outcome string, staged_rows bigint,
    raw_rows bigint, raw_loaded_at timestamp, kept_staging string"""


class RunOutcome(NamedTuple):
    """A run's outcome, the resulting raw table state, and the staging path if it was retained."""

    run_at: datetime
    outcome: str
    staged_rows: int | None
    raw_rows: int
    raw_loaded_at: datetime | None
    kept_staging: str | None


class StagedRun(NamedTuple):
    """A run after staging and validation. If it is valid, ``snapshot`` is ready to commit."""

    run_at: datetime
    outcome: str
    rows: int
    staging: StagingTable
    snapshot: Draft | None


def load_extract(
    warehouse: Warehouse, extract: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Overwrite the raw table with an already tabular extract, tolerating malformed items."""
    return warehouse.table("raw", RAW).replace(
        require_non_empty(orders_raw(extract, loaded_at))
    )


def group_downloads_by_run(downloads: DataFrame) -> Runs:
    """Group the records of downloaded CSV files by ``run_at``. Each group is one full extract."""
    records = extract_records(downloads)
    # Collects only one timestamp per run; each run is then loaded by its own Spark jobs.
    runs = downloads.select(F.unix_micros("run_at")).distinct().collect()
    run_timestamps = (from_micros(micros) for (micros,) in runs)
    return {
        run_at: records.where(F.col("run_at") == run_at) for run_at in run_timestamps
    }


def load_runs(
    warehouse: Warehouse, runs: Runs, on_loaded: Callable[[], object] | None = None
) -> list[RunOutcome]:
    """Load each run's records, oldest first, and log the outcomes in ``load_runs``.

    Only runs already logged as loaded count as replays, and they produce no outcome. Any other run
    no newer than the raw table keeps its previous failure, or else is marked 'outdated'. Newer runs
    that failed before are retried. ``on_loaded`` is called each time the raw table is replaced.
    """
    raw_rows, raw_loaded_at = _get_last_completed_load(warehouse)
    pending = sorted(
        run_at for run_at in runs if raw_loaded_at is None or run_at > raw_loaded_at
    )
    outcomes = _reject_stale_runs(
        warehouse, sorted(runs.keys() - pending), raw_rows, raw_loaded_at
    )

    def stage_run(run_at: datetime) -> StagedRun:
        return stage_batch(warehouse, runs[run_at], run_at)

    for chunk in batched(pending, MAX_CONCURRENT_JOBS):
        for run in map_concurrently(warehouse.spark, stage_run, chunk):
            if run.snapshot:
                publish_snapshot(warehouse, run)
                raw_rows, raw_loaded_at = run.rows, run.run_at
                if on_loaded:
                    on_loaded()
            else:
                logger.warning(
                    "run %s: %s; kept %s", run.run_at, run.outcome, run.staging.name
                )
            outcomes.append(_build_run_outcome(run, raw_rows, raw_loaded_at))
        _log_outcomes(warehouse, outcomes)
    _create_missing_tables(warehouse)
    return outcomes


def stage_batch(
    warehouse: Warehouse, records: DataFrame, run_at: datetime
) -> StagedRun:
    """Write a run's staging table, validate the run and prepare its snapshot if it is valid."""
    observation = Observation()
    orders = (
        records.observe(observation, *to_aliased_columns(_FILE_VALIDATION_AGGS))
        .where("is_record")
        .select(*ORDER_COLUMNS)
    )
    name = f"{RAW}_staging_{run_at.astimezone(UTC):%Y%m%d_%H%M%S_%f}"
    staging = StagingTable(
        warehouse.name("raw", name), warehouse.folder("raw", f"{RAW}_staging")
    )
    staged = staging.create(add_loaded_at(audit(orders), run_at))
    run = StagedRun(
        run_at,
        observation.get["defect"] or "loaded",
        observation.get["records"],
        staging,
        None,
    )
    return _prepare_snapshot(warehouse, run, staged) if run.outcome == "loaded" else run


def publish_snapshot(warehouse: Warehouse, run: StagedRun) -> None:
    """Commit a valid run's snapshot to the raw table and drop its staging table."""
    raw = warehouse.table("raw", RAW)
    position = to_micros(run.run_at)
    if raw.has_reached(position):
        run.snapshot.folder.remove()
    else:
        raw.commit(run.snapshot, position)
    run.staging.drop()
    logger.info("run %s loaded %d rows into %s", run.run_at, run.rows, raw.name)


def _prepare_snapshot(
    warehouse: Warehouse, run: StagedRun, staged: DataFrame
) -> StagedRun:
    observation = Observation()
    parsed = (
        parse_items(staged)
        .observe(observation, *to_aliased_columns(_STAGING_VALIDATION_AGGS))
        .select(*RAW_COLUMNS)
    )
    snapshot = warehouse.table("raw", RAW).write(parsed)
    if observation.get == {"records": run.rows, "malformed": 0}:
        return run._replace(snapshot=snapshot)
    snapshot.folder.remove()
    if (written_rows := observation.get["records"]) != run.rows:
        raise OSError(
            f"{run.staging.name} holds {written_rows} of the {run.rows} records read"
        )
    return run._replace(outcome="malformed_json")


def _build_run_outcome(
    run: StagedRun, raw_rows: int, raw_loaded_at: datetime | None
) -> RunOutcome:
    # If a file was rejected, the staged row count does not reflect the size of the extract.
    staged_rows = run.rows if run.outcome in ("loaded", "malformed_json") else None
    staging_path = None if run.snapshot else run.staging.folder.path
    return RunOutcome(
        run.run_at, run.outcome, staged_rows, raw_rows, raw_loaded_at, staging_path
    )


def _reject_stale_runs(
    warehouse: Warehouse,
    stale_runs: list[datetime],
    raw_rows: int,
    raw_loaded_at: datetime | None,
) -> list[RunOutcome]:
    outcomes = {
        run_at: RunOutcome(run_at, "outdated", None, raw_rows, raw_loaded_at, None)
        for run_at in stale_runs
    }
    if stale_runs and (log := warehouse.table("raw", "load_runs")).exists():
        logged = (
            log.read().where(F.col("run_at").isin(stale_runs)).toArrow().to_pylist()
        )
        outcomes |= {entry["run_at"]: RunOutcome(**entry) for entry in logged}
    rejected = [run for run in outcomes.values() if run.outcome != "loaded"]
    for run in rejected:
        logger.warning(
            "run %s is refused: the load of %s is in place", run.run_at, raw_loaded_at
        )
    if rejected:
        _log_outcomes(warehouse, rejected)
    return rejected


def _get_last_completed_load(warehouse: Warehouse) -> tuple[int, datetime | None]:
    """Return the row count and timestamp of the last completed load."""
    raw = warehouse.table("raw", RAW)
    log = warehouse.table("raw", "load_runs")
    if raw.exists() and raw.position() is None:
        # Loads done by ``load_extract`` are not recorded in the run log.
        last_load = raw.read().selectExpr("count(*)", "unix_micros(max(_loaded_at))")
    elif log.exists():
        loaded = log.read().where("outcome = 'loaded'")
        last_load = loaded.selectExpr(
            "max_by(raw_rows, run_at)", "unix_micros(max(run_at))"
        )
    else:
        return 0, None
    row_count, micros = last_load.first()
    return (0, None) if micros is None else (row_count, from_micros(micros))


def _log_outcomes(warehouse: Warehouse, outcomes: list[RunOutcome]) -> None:
    log = warehouse.table("raw", "load_runs")
    entries = create_local_dataframe(warehouse.spark, outcomes, OUTCOME_SCHEMA)
    if log.exists():
        entries = log.read().join(entries, "run_at", "left_anti").unionByName(entries)
    log.replace(entries.hint("rebalance"))


def _create_missing_tables(warehouse: Warehouse) -> None:
    if not warehouse.table("raw", "load_runs").exists():
        _log_outcomes(warehouse, [])
    if not (raw := warehouse.table("raw", RAW)).exists():
        raw.replace(
            orders_raw(create_local_dataframe(warehouse.spark, [], ORDER_SCHEMA))
        )
