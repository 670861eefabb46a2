"""Find the load runs in a feed that a job has not applied yet.

A nightly job finds one pending run. A job with a backlog applies several runs per batch, with the
same result as applying them sequentially, so it reads the target tables once per batch, not per run.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.errors import LateRunError
from ordermill.functions.dates import from_micros
from ordermill.session import create_local_dataframe
from ordermill.storage.tables import LogTable, Table

# Limits both the work lost on failure and the rows per order in a batch's window partitions.
RUNS_PER_BATCH = 31


def iter_pending_batches(
    feed: DataFrame,
    runs: LogTable,
    tables: Sequence[Table],
    runs_per_batch: int = RUNS_PER_BATCH,
) -> Iterator[tuple[DataFrame, int | None]]:
    """Yield batches of whole pending runs, each with the position to commit it at.

    The job must commit to ``tables`` in the given order. Each batch's runs and row counts are
    logged to ``runs`` first, so an interrupted batch is replayed unchanged, and a run that arrives
    late or changes after being logged raises :class:`LateRunError` instead of being skipped. If
    nothing is pending and tables are missing, one empty batch lets the job create them.
    """
    committed = tables[-1].position()
    logged = runs.position()
    if logged is not None:
        _check_no_late_rows(_filter_by_load_time(feed, None, logged), runs)
    if logged != committed:
        yield _filter_by_load_time(feed, committed, logged), logged
    may_have_more = True
    while may_have_more and (
        run_sizes := _get_earliest_runs(
            _filter_by_load_time(feed, logged, None), runs_per_batch
        )
    ):
        if run_sizes[0][0] is None:
            raise LateRunError(f"{run_sizes[0][1]} rows of the feed belong to no run")
        committed, logged = logged, run_sizes[-1][0]
        entries = create_local_dataframe(
            feed.sparkSession, run_sizes, "run bigint, n_rows bigint"
        ).coalesce(1)
        runs.append(
            entries.selectExpr("timestamp_micros(run) AS _loaded_at", "n_rows"), logged
        )
        yield _filter_by_load_time(feed, committed, logged), logged
        may_have_more = len(run_sizes) == runs_per_batch
    if not all(table.exists() for table in tables):
        yield feed.where("false"), None


def _check_no_late_rows(feed: DataFrame, runs: LogTable) -> None:
    applied = runs.read().selectExpr("unix_micros(_loaded_at) AS run", "n_rows")
    counts = _count_rows_per_run(feed).join(applied, "run", "left").fillna(0, "n_rows")
    if (
        mismatches := counts.where("count != n_rows")
        .orderBy("run")
        .take(RUNS_PER_BATCH)
    ):
        details = (
            f"{from_micros(run)} has {actual} rows, {expected} applied"
            for run, actual, expected in mismatches
        )
        raise LateRunError(f"runs differ from {runs.name}: {'; '.join(details)}")


def _get_earliest_runs(feed: DataFrame, limit: int) -> list[tuple[int | None, int]]:
    return [tuple(row) for row in _count_rows_per_run(feed).orderBy("run").take(limit)]


def _count_rows_per_run(feed: DataFrame) -> DataFrame:
    return feed.groupBy(F.unix_micros("_loaded_at").alias("run")).count()


def _filter_by_load_time(
    feed: DataFrame, after: int | None, until: int | None
) -> DataFrame:
    if after is not None:
        feed = feed.where(
            f"_loaded_at > timestamp_micros({after}) OR _loaded_at IS NULL"
        )
    return (
        feed
        if until is None
        else feed.where(f"_loaded_at <= timestamp_micros({until})")
    )
