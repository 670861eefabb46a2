"""Run a suite of checks as a single query.

Each relation is scanned once for all of its row and key checks, and all relations share a single
shuffle. Keys are counted rather than joined, so partial aggregation reduces a hot key to one row
per task before that shuffle. Checks on the same key share one group, and each relation emits its
keys only once per group.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.quality.checks import Check, KeyCheck, QueryCheck, RowCheck, Suite
from ordermill.quality.suites import ALL_CHECKS
from ordermill.session import create_local_dataframe, small_tasks, union_all

CHECK_SCHEMA = "relation string, check_type string, column_name string, severity string"
REPORT_SCHEMA = f"{CHECK_SCHEMA}, failures bigint, status string"

# Group number reserved for row checks. Each key lists the numbers of the checks that a row fails.
_ROW_CHECK_GROUPING = -1


class _KeySource(NamedTuple):
    """A relation and the filter that selects which of its rows are counted per key."""

    relation: str
    condition: str = "true"


class _CheckEntry(NamedTuple):
    number: int
    relation: str
    check: Check

    @property
    def sides(self) -> list[_KeySource]:
        """The sources of a key check: the checked relation, followed by its parent if any."""
        source = _KeySource(self.relation)
        parent = _KeySource(self.check.parent, self.check.parent_condition)
        return [source, parent] if parent.relation else [source]


class _KeyCheckGroup(NamedTuple):
    """Key checks that group by the same ``key`` expression."""

    key: str
    entries: list[_CheckEntry]

    @property
    def sides(self) -> list[_KeySource]:
        return list(
            dict.fromkeys(side for entry in self.entries for side in entry.sides)
        )

    def counts_by_check(self) -> str:
        """Return a SQL array expression with one struct of source row counts per check."""
        struct_exprs = []
        for entry in self.entries:
            count_columns = (f"n{self.sides.index(side)}" for side in entry.sides)
            struct_exprs.append(_counts_struct_expr(entry.number, *count_columns))
        return f"array({', '.join(struct_exprs)})"


def quality_report(
    relations: Mapping[str, DataFrame], suite: Suite = ALL_CHECKS
) -> DataFrame:
    """Return one row per check, with its ``failures`` and a ``status`` of pass, warn or error."""
    check_pairs = [
        (relation, check) for relation, checks in suite.items() for check in checks
    ]
    if not check_pairs:
        raise ValueError("the suite has no checks")
    entries = [_CheckEntry(number, *pair) for number, pair in enumerate(check_pairs)]
    counts = [
        _run_query_check(relations, entry)
        for entry in entries
        if isinstance(entry.check, QueryCheck)
    ]
    if len(counts) < len(entries):
        groups = _group_checks_by_key(entries)
        counts.append(
            _count_failures(_build_key_rows(relations, entries, groups), groups)
        )
    metadata = [
        (number, relation, check.check_type, check.column_name, check.severity)
        for number, relation, check in entries
    ]
    # The failure counts are safe to broadcast: at most one row per check.
    return (
        create_local_dataframe(
            counts[0].sparkSession, metadata, f"check_number int, {CHECK_SCHEMA}"
        )
        .join(F.broadcast(union_all(counts)), "check_number", "left")
        .drop("check_number")
        .fillna(0, "failures")
        .withColumn("status", F.expr("if(failures = 0, 'pass', severity)"))
    )


def run_checks(
    relations: Mapping[str, DataFrame], suite: Suite = ALL_CHECKS
) -> DataFrame:
    """Eagerly evaluate :func:`quality_report`, scaling task count rather than task size.

    Most keys are unique, so a task holds nearly all of its input in memory. One row per check is
    collected to the driver.
    """
    report = quality_report(relations, suite)
    with small_tasks(report.sparkSession):
        return report.sparkSession.createDataFrame(report.toArrow(), report.schema)


def has_errors(report: DataFrame) -> bool:
    """Return whether any error-level check in the report failed. Warnings are ignored."""
    return not report.where("status = 'error'").isEmpty()


def _group_checks_by_key(entries: Sequence[_CheckEntry]) -> list[_KeyCheckGroup]:
    entries_by_key = defaultdict(list)
    for entry in entries:
        if isinstance(entry.check, KeyCheck):
            entries_by_key[entry.check.key].append(entry)
    return [_KeyCheckGroup(*pair) for pair in entries_by_key.items()]


def _build_key_rows(
    relations: Mapping[str, DataFrame],
    entries: Sequence[_CheckEntry],
    groups: Sequence[_KeyCheckGroup],
) -> DataFrame:
    """Emit each row's key for every group, plus an extra key if the row fails any row checks."""
    stack_rows = defaultdict(list)
    row_check_exprs = defaultdict(list)
    for number, group in enumerate(groups):
        for side, (relation, condition) in enumerate(group.sides):
            stack_rows[relation].append(
                f"{number}, if({condition}, {group.key}, NULL), {side}"
            )
    for number, relation, check in entries:
        if isinstance(check, RowCheck):
            row_check_exprs[relation].append(f"if({check.fails}, '{number}', NULL)")
    for relation, exprs in row_check_exprs.items():
        stack_rows[relation].append(
            f"{_ROW_CHECK_GROUPING}, concat_ws(',', {', '.join(exprs)}), 0"
        )
    keys = union_all(
        relations[relation].selectExpr(
            f"stack({len(rows)}, {', '.join(rows)}) AS (grouping_number, key, side)"
        )
        for relation, rows in stack_rows.items()
    )
    return keys.where(
        f"key IS NOT NULL AND (grouping_number != {_ROW_CHECK_GROUPING} OR key != '')"
    )


def _count_failures(keys: DataFrame, groups: Sequence[_KeyCheckGroup]) -> DataFrame:
    n_sides = max((len(group.sides) for group in groups), default=1)
    count_exprs = {
        _ROW_CHECK_GROUPING: f"array({_counts_struct_expr(_ROW_CHECK_GROUPING, 'n0')})"
    }
    count_exprs |= {
        number: group.counts_by_check() for number, group in enumerate(groups)
    }
    rules = {_ROW_CHECK_GROUPING: "n"}
    rules |= {
        entry.number: entry.check.failures
        for group in groups
        for entry in group.entries
    }
    check_numbers_expr = f"""
        CASE check_number WHEN {_ROW_CHECK_GROUPING} THEN cast(split(key, ',') AS array<int>)
                          ELSE array(check_number) END"""
    return (
        keys.groupBy("grouping_number", "key")
        .agg(
            *(F.expr(f"count_if(side = {side}) AS n{side}") for side in range(n_sides))
        )
        .selectExpr("key", f"inline({_case_expr('grouping_number', count_exprs)})")
        # Ignore keys that appear only in the sources of other checks in the same group.
        .where("n + parents > 0")
        .withColumn("failures", F.expr(_case_expr("check_number", rules)))
        .where("failures > 0")
        .selectExpr(f"explode({check_numbers_expr}) AS check_number", "failures")
        .groupBy("check_number")
        .agg(F.sum("failures").alias("failures"))
    )


def _counts_struct_expr(
    check_number: int, row_count: str, parent_count: str = "0L"
) -> str:
    return f"struct({check_number} AS check_number, {row_count} AS n, {parent_count} AS parents)"


def _case_expr(column: str, results: Mapping[int, str]) -> str:
    branches = " ".join(
        f"WHEN {value} THEN {result}" for value, result in results.items()
    )
    return f"CASE {column} {branches} END"


def _run_query_check(
    relations: Mapping[str, DataFrame], entry: _CheckEntry
) -> DataFrame:
    violations = entry.check.query(
        *(relations[n] for n in (entry.relation, *entry.check.others))
    )
    return violations.selectExpr(
        f"{entry.number} AS check_number", "count(*) AS failures"
    )
