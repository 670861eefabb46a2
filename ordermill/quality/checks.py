"""Data quality check definitions. A suite maps each relation name to its checks."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass
from typing import Literal

from pyspark.sql import DataFrame

from ordermill.functions.keys import encode_composite_key
from ordermill.functions.sql import Constant
from ordermill.quality.violations import out_of_range_expr, not_in_values_expr

type Severity = Literal["error", "warn"]
type Suite = Mapping[str, Sequence[Check]]

_DUPLICATE_KEY_EXPR = "if(n > 1, 1, 0)"


@dataclass(frozen=True)
class Check:
    """Base class holding a check's report metadata. An error stops a build; a warning does not."""

    check_type: str
    column_name: str
    _: KW_ONLY
    severity: Severity = "error"
    description: str = ""

    def __post_init__(self) -> None:
        if self.severity not in ("error", "warn"):
            raise ValueError(f"severity is 'error' or 'warn', not {self.severity!r}")

    @property
    def also_reads(self) -> tuple[str, ...]:
        """Names of the relations this check depends on, besides the one being checked."""
        return ()


@dataclass(frozen=True)
class RowCheck(Check):
    """Counts the rows for which the SQL condition ``fails`` is true."""

    fails: str


@dataclass(frozen=True)
class KeyCheck(Check):
    """Groups rows by the SQL expression ``key``, excluding null keys, and sums ``failures``.

    ``failures`` is a SQL expression over ``n``, the group's row count, and ``parents``, the number
    of rows in the ``parent`` relation that have the same key and satisfy ``parent_condition``.
    """

    key: str
    failures: str
    parent: str | None = None
    parent_condition: str = "true"

    @property
    def also_reads(self) -> tuple[str, ...]:
        return (self.parent,) if self.parent else ()


@dataclass(frozen=True)
class QueryCheck(Check):
    """Counts the rows ``query`` returns when called with the checked relation, then ``others``."""

    query: Callable[..., DataFrame]
    others: tuple[str, ...] = ()

    @property
    def also_reads(self) -> tuple[str, ...]:
        return self.others


def not_null(*columns: str, severity: Severity = "error") -> list[Check]:
    """Return a not-null check for each column. Empty strings pass."""
    return [
        RowCheck("not_null", name, f"{name} IS NULL", severity=severity)
        for name in columns
    ]


def accepted_range(
    column: str,
    min_value: Constant,
    inclusive: bool = True,
    severity: Severity = "error",
) -> Check:
    """Check that no value in ``column`` violates the lower bound."""
    failure_condition = out_of_range_expr(column, min_value, inclusive)
    return RowCheck("accepted_range", column, failure_condition, severity=severity)


def accepted_values(
    column: str, values: Sequence[Constant], severity: Severity = "error"
) -> Check:
    """Check that non-null values are in ``values``. Each distinct invalid value is one failure."""
    key = f"CASE WHEN {not_in_values_expr(column, values)} THEN string({column}) END"
    return KeyCheck("accepted_values", column, key, "1", severity=severity)


def unique(column: str, severity: Severity = "error") -> Check:
    """Check that non-null values are unique. Each duplicated value is one failure."""
    return KeyCheck(
        "unique", column, f"string({column})", _DUPLICATE_KEY_EXPR, severity=severity
    )


def unique_combination(*columns: str, severity: Severity = "error") -> Check:
    """Check that a composite key is unique (nulls are equal). Each duplicated key fails once."""
    label = ",".join(columns)
    return KeyCheck(
        "unique_combination",
        label,
        encode_composite_key(columns),
        _DUPLICATE_KEY_EXPR,
        severity=severity,
    )


def relationship(column: str, parent: str, severity: Severity = "error") -> Check:
    """Check that non-null values exist in the parent's ``column``. Each orphan row is a failure."""
    key = f"string({column})"
    orphan_count_expr = "if(parents = 0, n, 0)"
    return KeyCheck(
        "relationships", column, key, orphan_count_expr, parent, severity=severity
    )
