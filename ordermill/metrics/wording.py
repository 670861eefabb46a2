"""Rule-based parser that converts an English question into a metric query.

The question is tagged, then a fixed list of patterns consumes the matching tags. There is no formal
grammar or fuzzy matching: a question is rejected if any tag is left unconsumed.
"""

import re
from datetime import date, timedelta

from ordermill.errors import UnclearQuestionError
from ordermill.metrics.layer import Filter
from ordermill.metrics.model import MetricModel
from ordermill.metrics.query import MetricQuery
from ordermill.metrics.vocabulary import tag_words

# Top-N limit for questions that do not specify one, e.g. "our best products".
DEFAULT_TOP = 10

_YEAR = r"number:((?:19|20)\d\d) "
_TIME_SPAN = r"(recent:\S+ |(?:last )?months:\S+ (?:(?:in )?year:\d+ )?|year:\d+ )"
_LIST_START = r"(?:rank:|(?:reachable:\S+ )?many:)"
_DIMENSION = r"(?:one|many):\S+ "
_METRIC = r"(?:count )?metric:\S+ "
_FILTER = r"(?:product|reachable):\S+ "
_CUSTOMERS = "many:customer_id "
_AMBIGUOUS_RANKING_PATTERNS = (
    r"rank:\S+ metric:\w+_count ",  # "the biggest orders" does not mean the highest order count
    r"metric:\S+ each one:(?:customer|product)_",  # "revenue per customer" may mean an average
    r"rank:.* \w+:customer_id hint:total_quantity ",  # "what top customers buy" asks for products
)
_YES_NO_QUESTION_PATTERN = r"(?i)\W*(is|are|was|were|do|does|did|has|have)\b"


class _Tags:
    """A question's tags, stored as one string of space-terminated tags for regex matching."""

    def __init__(self, tags: list[str]) -> None:
        self.text = "".join(f"{tag} " for tag in tags)

    def find(self, pattern: str) -> list:
        return re.findall(rf"(?<!\S)(?:{pattern})", self.text)

    def rewrite(self, pattern: str, replacement: str) -> None:
        self.text = re.sub(rf"(?<!\S)(?:{pattern})", replacement, self.text)

    def take(self, pattern: str) -> list:
        matches = self.find(pattern)
        self.rewrite(pattern, "")
        return list(dict.fromkeys(matches))


def parse_question(
    question: str | None, model: MetricModel, today: date
) -> MetricQuery:
    """Parse a question into a query, or raise :class:`UnclearQuestionError` with the reason."""
    tags = _Tags(tag_words(question or "", model))
    unknown_words = tags.take(r"unknown:(\S+) ")
    _reject_if(unknown_words, f"the model does not cover: {', '.join(unknown_words)}")
    filters = _consume_date_filters(tags, today)
    tags.rewrite("(?:can |(not ))reach ", r"\1reachable:true ")
    is_comparison = bool(tags.find("compare "))
    tags.rewrite(rf"({_FILTER})(?:and |compare |to )+(?={_FILTER})", r"\1")
    tags.rewrite(rf"in |can |onwards |compare |(?:from |to )(?={_FILTER}|each )", "")
    products = [product.upper() for product in tags.take(r"product:(\S+) ")]
    filters += [Filter("product_id", "in", tuple(products))] if products else []
    filters += _consume_reachability_filters(tags, is_comparison)

    if tags.find("rank:"):
        _reject_if(
            is_comparison or re.match(_YES_NO_QUESTION_PATTERN, question),
            "ask which, not whether",
        )
        query = _parse_ranking(tags, filters)
        _reject_if(
            len(products) == 1 and query.by[-1] == "product_id",
            "one product has no rank",
        )
    else:
        query = _parse_breakdown(tags, filters, len(products) > 1, is_comparison)
    _reject_if(tags.find("number:"), "a number has no clear use")
    _reject_if(tags.text, f"no known phrasing has a place for: {tags.text.strip()}")
    _reject_if(len(query.by) > 2, "ask for at most two groupings")
    return query


def _parse_ranking(tags: _Tags, filters: list[Filter]) -> MetricQuery:
    """Parse a top-N question, e.g. "the three products with the most orders in each month"."""
    _reject_if(
        len(set(tags.find(r"rank:\S+"))) > 1,
        "ask for the highest or the lowest, not both",
    )
    limits = tags.find(rf"rank:\S+ number:(\d+) |number:(\d+) (?={_LIST_START})")
    _reject_if(len(limits) > 1, "a number has no clear use")
    tags.rewrite(rf"(rank:\S+ )number:\d+ |number:\d+ (?={_LIST_START})", r"\1")
    tags.rewrite(rf"(count |by ){_CUSTOMERS}", r"\1metric:customer_count ")
    _reject_if(
        tags.find("|".join(_AMBIGUOUS_RANKING_PATTERNS)),
        "it is unclear what to rank by",
    )
    metrics = tags.find(r"(?:rank:\S+ |by )(?:count )?metric:(\S+) ")
    _reject_if(len(metrics) > 1, "rank by one metric at a time")
    tags.rewrite(rf"(?:(rank:\S+ )|by ){_METRIC}", r"\1")
    tags.rewrite("by (?=hint:)", "")

    partition_by = _consume_dimensions(tags)
    # "What sold best" names no dimension, so default to ranking products.
    default_subjects = (
        [("one", "product_id")] if tags.find(r"^hint:total_quantity rank:") else []
    )
    subjects = tags.take(r"(one|many):(\S+) ") or default_subjects
    names = {name for _, name in subjects}
    _reject_if(
        len(names) != 1 or names <= set(partition_by),
        "it is unclear what is to be ranked",
    )
    (subject,), is_plural = names, any(form == "many" for form, _ in subjects)
    top_n = (
        int("".join(limits[0]))
        if limits
        else DEFAULT_TOP if is_plural and not partition_by else 1
    )
    _reject_if(top_n < 1 or top_n > 1 and not is_plural, "a number has no clear use")

    (direction,), hints = tags.take(r"rank:(\S+) (?:count )?"), tags.take(
        r"hint:(\S+) "
    )
    # Exclude null keys such as dates or customers. Null products stay, to match the weekly report.
    not_null = [] if subject == "product_id" else [Filter(subject, "known", True)]
    metric = (*metrics, *reversed(hints), "total_revenue")[0]
    return MetricQuery(
        (metric,),
        (*partition_by, subject),
        (*filters, *not_null),
        top_n,
        direction == "low",
    )


def _parse_breakdown(
    tags: _Tags, filters: list[Filter], has_multiple_products: bool, is_comparison: bool
) -> MetricQuery:
    """Parse an aggregation question, e.g. "how many orders per month and reachability"."""
    _reject_if(
        tags.find("count metric:total_revenue "), "ask for orders, units or revenue"
    )
    tags.rewrite(rf"^({_DIMENSION})by (?={_METRIC})", r"each \1")
    customer_count_pattern = (
        rf"(?:count |(metric:\S+ and )){_CUSTOMERS}|^{_CUSTOMERS}(?=each |by |and )"
    )
    tags.rewrite(customer_count_pattern, r"\1count metric:customer_count ")
    group_by = _consume_dimensions(tags)
    hints = tags.take(r"hint:(\S+) ")
    _reject_if(
        tags.find(rf"count metric:\S+ {_METRIC}(?!and )"), "it is unclear what to count"
    )
    metrics = tags.take(rf"metric:(\S+) (?:and (?={_METRIC}))?")
    # "What did we sell" asks for products, whereas "how many did we sell" asks for units.
    can_use_hint = (
        tags.take("count ")
        or group_by
        or is_comparison
        or hints[:1] != ["total_quantity"]
    )
    metrics = metrics or (hints[:1] if can_use_hint else [])
    _reject_if(
        tags.find(_DIMENSION),
        "only metrics can be counted, and groups need 'each' or 'by'",
    )
    _reject_if(not metrics, "no metric is named")
    if has_multiple_products and "product_id" not in group_by:
        # "Orders with A1 and B1" is ambiguous: it may mean orders containing both products.
        has_count_metric = any(name.endswith("_count") for name in metrics)
        _reject_if(
            has_count_metric and not is_comparison,
            "ask about one product, or about each",
        )
        group_by.append("product_id")
    has_comparison_targets = (
        has_multiple_products or "has_valid_contact" in group_by or len(metrics) > 1
    )
    is_ambiguous = not has_comparison_targets and (filters or not group_by)
    _reject_if(is_comparison and is_ambiguous, "it is unclear what is to be compared")
    if (
        is_comparison
        and "has_valid_contact" in group_by
        and "customer_count" not in metrics
    ):
        # Totals for two customer segments are only comparable alongside the segment sizes.
        metrics.append("customer_count")
    return MetricQuery(tuple(metrics), tuple(group_by), tuple(filters))


def _consume_dimensions(tags: _Tags) -> list[str]:
    clauses = tags.take(
        rf"(?:each |by ){_DIMENSION}(?:and (?:each |by )?{_DIMENSION})*"
    )
    return list(dict.fromkeys(re.findall(r":(\S+)", "".join(clauses))))


def _consume_reachability_filters(tags: _Tags, is_comparison: bool) -> list[Filter]:
    """Extract a reachability filter. If both segments are named or compared, group by them."""
    tags.rewrite("not reachable:true ", "reachable:false ")
    _reject_if(tags.find("not "), "a negation is unclear")
    tags.rewrite(r"(each |by |and )reachable:true $", r"\1one:has_valid_contact ")
    if not tags.find("rank:"):
        # In "revenue from reachable customers", "customers" is neither a metric nor a dimension.
        qualifier_pattern = (
            rf"(count (?:reachable:\S+ )+{_CUSTOMERS})|(?:by )?((?:reachable:\S+ )+)"
        )
        tags.rewrite(rf"{qualifier_pattern}{_CUSTOMERS}(?!by metric:)", r"\1\2")
    values = tags.take(r"reachable:(\S+) ")
    if len(values) > 1 or values and is_comparison:
        tags.text += "each one:has_valid_contact "
        return []
    return [Filter("has_valid_contact", "=", value == "true") for value in values]


def _consume_date_filters(tags: _Tags, today: date) -> list[Filter]:
    """Extract date range filters. A number is a year only if both its value and position fit."""
    tags.rewrite(
        rf"((?:in|from|since|until|to|after|before|months:\S+) ){_YEAR}", r"\1year:\2 "
    )
    _reject_if(
        tags.find(rf"(?<!high )(?<!low ){_YEAR}{_LIST_START}"),
        "a number may be a year or not",
    )
    tags.rewrite(rf"(?<!high )(?<!low ){_YEAR}", r"year:\1 ")
    for offset in (0, 1):
        tags.rewrite(
            rf"(months:\S+ (?:in )?)recent:year:{offset} ",
            rf"\1year:{today.year - offset} ",
        )

    ranges = []
    for *start_spans, end_span in tags.take(
        rf"(?:from {_TIME_SPAN}(?:to |until )|between {_TIME_SPAN}and ){_TIME_SPAN}"
    ):
        # In "from March to May 2025", resolve March relative to the end of the range.
        start_span, (_, end) = "".join(start_spans), _span(end_span, today)
        reference_date = (
            end - timedelta(1) if start_span.startswith("months") else today
        )
        ranges.append((_span(start_span, reference_date)[0], end))
    for spans in tags.take(
        rf"(?:from |since )?{_TIME_SPAN}onwards |since {_TIME_SPAN}"
    ):
        ranges.append((_span("".join(spans), today)[0], None))
    for preposition, span in tags.take(rf"(before |after |until |from |){_TIME_SPAN}"):
        _reject_if(preposition == "from ", "say 'in' or 'since' a period")
        start, end = _span(span, today)
        open_ended = {
            "before ": (None, start),
            "after ": (end, None),
            "until ": (None, end),
        }
        ranges.append(open_ended.get(preposition, (start, end)))
    _reject_if(len(ranges) > 1, "ask for one period at a time")
    start, end = ranges[0] if ranges else (None, None)
    _reject_if(start and end and start >= end, "the period ends before it begins")
    return [
        Filter("order_date", op, bound)
        for op, bound in ((">=", start), ("<", end))
        if bound
    ]


def _span(span: str, reference_date: date) -> tuple[date, date]:
    """Return a period's inclusive start date and exclusive end date.

    A month, quarter or season without a year resolves to the latest one that has started as of
    ``reference_date``, or to the latest completed one if preceded by "last".
    """
    parts = {kind: values for kind, *values in (tag.split(":") for tag in span.split())}
    reference_month = 12 * reference_date.year + reference_date.month - 1
    if "recent" in parts:
        unit, offset = parts["recent"]
        if days := {"day": 1, "week": 7}.get(unit):
            start = reference_date - timedelta(
                reference_date.weekday() % days + days * int(offset)
            )
            return start, start + timedelta(days)
        length = {"month": 1, "quarter": 3, "year": 12}[unit]
        start_month = (reference_month // length - int(offset)) * length
    else:
        month, length = map(int, parts.get("months", (1, 12)))
        latest_start = reference_month - length if "last" in parts else reference_month
        year = (
            int(parts["year"][0])
            if "year" in parts
            else (latest_start - month + 1) // 12
        )
        start_month = 12 * year + month - 1
    return tuple(
        date(months // 12, months % 12 + 1, 1)
        for months in (start_month, start_month + length)
    )


def _reject_if(condition: object, reason: str) -> None:
    if condition:
        raise UnclearQuestionError(reason)
