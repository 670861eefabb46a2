"""Vocabulary that maps the English words and phrases in a question to semantic tags."""

import re
from functools import cache

from ordermill.metrics.model import MetricModel, build_synonym_map

# A lowercase token matching this pattern is a product id, unless it is in the vocabulary (e.g. q1).
PRODUCT_ID_PATTERN = "[a-z][0-9]+"

_NUMBER_WORDS = "one two three four five six seven eight nine ten eleven twelve".split()
_QUARTERS = "first second third fourth".split()
_PERIODS = "week month quarter year".split()
_MONTHS = """
    january february march april may june july august september october november december""".split()

# Common phrases that supplement the model's synonyms. A hint is a fallback metric, used only if
# none is named explicitly. ``one`` and ``many`` mark singular and plural dimensions. ``months:3:3``
# means three months starting in March, and ``recent:month:1`` means the previous month.
_PHRASES_BY_TAG = {
    "rank:high": "highest, biggest, largest, greatest, best, top, leading",
    "rank:low": "lowest, smallest, worst, bottom",
    "rank:high count": "most",
    "rank:low count": "least, fewest",
    "rank:high hint:order_count": "busiest",
    "rank:low hint:order_count": "quietest",
    "count": "how many, number of",
    "count metric:order_count": "number of orders, order count",
    "count metric:line_count": "line count",
    "count many:customer_id": "number of customers, customer count",
    "each": "each, every, per",
    "each one:order_date": "daily",
    "each one:week_start": "weekly",
    "each one:month_start": "monthly",
    "each one:quarter_start": "quarterly",
    "each one:year_start": "yearly, annual",
    "compare": "compare, compared, versus, vs, less, more, fewer",
    "not": "not, cannot, cant, no longer",
    "in": "in, during, of, for, on",
    "until": "until, till, through, up to",
    "onwards": "onwards, onward, to date, so far, until now, until today",
    "by": "by, broken down by, grouped by, split by",
    **{word: word for word in "after and before between from last since to".split()},
    "reachable:true": "reachable, contactable",
    "can": "can, could",
    "reach": "reach, reached, contact, contacted, get hold of",
    "unknown:prices": "how much is, how much are",
    "reachable:false": "unreachable, uncontactable",
    "metric:total_revenue": "income, takings",
    "metric:total_quantity": "quantity, pieces, sales volume, unit sales",
    "metric:line_count": "line items",
    "metric:order_count": "purchases, distinct orders, unique orders",
    "hint:total_revenue": "how much, spend, spends, spent, earn, earns, earned, selling, grossing",
    "hint:total_quantity": "sell, sells, sold, move, moves, moved, buy, bought, ordered",
    "one:product_id hint:total_revenue": "seller",
    "many:product_id hint:total_revenue": "sellers",
    "rank:high one:product_id hint:total_revenue": "bestseller",
    "rank:high many:product_id hint:total_revenue": "bestsellers",
    "one:product_id": "item, article",
    "many:product_id": "articles",
    "one:customer_id": "client, buyer, who",
    "many:customer_id": "clients, buyers, distinct customers, unique customers",
    "one:order_date": "day",
    "many:order_date": "days",
    "one:has_valid_contact": "reachability",
    "number:20": "twenty",
    "number:50": "fifty",
    "months:1:6": "h1",
    "months:7:6": "h2",
    "months:3:3": "spring",
    "months:6:3": "summer",
    "months:9:3": "autumn",
    "months:12:3": "winter",
    **{
        f"months:{3 * n - 2}:3": f"q{n}, {nth} quarter"
        for n, nth in enumerate(_QUARTERS, 1)
    },
    **{f"months:{number}:1": month for number, month in enumerate(_MONTHS, 1)},
    **{f"number:{number}": word for number, word in enumerate(_NUMBER_WORDS, 1)},
    "recent:day:1": "yesterday",
    **{f"recent:{unit}:0": f"this {unit}" for unit in _PERIODS},
    **{f"recent:{unit}:1": f"last {unit}" for unit in _PERIODS},
    **{f"recent:{unit}:0 onwards": f"{unit} to date" for unit in _PERIODS},
    "": "all time, may i, may we",
}

# Words that carry no meaning for a metric query.
_STOP_WORDS = """
    a all altogether an are be been bring brought came come did do does generate generated get give
    got had has have i is it list made make me our overall place placed please receive received show
    still take tell than that the their there took total us was we were what which with""".split()


def tag_words(question: str, model: MetricModel) -> list[str]:
    """Tokenize and tag a question, longest phrase first. Unrecognised tokens get ``unknown``."""
    vocabulary = _build_vocabulary(model)
    text = " ".join(
        re.findall(r"\w+|[<>=%/*+$]", re.sub(r"['’]s\b|['’]", "", question.lower()))
    )
    phrases = sorted(
        (phrase for phrase in vocabulary if " " in phrase), key=len, reverse=True
    )

    def tag_token(token: str) -> str:
        if re.fullmatch("[0-9]{1,18}", token):
            return f"number:{token}"
        kind = "product" if re.fullmatch(PRODUCT_ID_PATTERN, token) else "unknown"
        return vocabulary.get(token, f"{kind}:{token}")

    tokens = re.findall(
        rf"(?:{'|'.join(map(re.escape, phrases))})\b|\S+", text.replace("_", " ")
    )
    return " ".join(map(tag_token, tokens)).split()


@cache
def _build_vocabulary(model: MetricModel) -> dict[str, str]:
    tags = dict.fromkeys(_STOP_WORDS, "")
    for word, name in build_synonym_map(model.metrics).items():
        tags[word] = f"metric:{name}"
    for word, name in build_synonym_map(model.dimensions + model.groupings).items():
        tags[word], tags[f"{word}s"] = f"one:{name}", f"many:{name}"
    tags = {phrase.replace("_", " "): tag for phrase, tag in tags.items()}
    for tag, phrases in _PHRASES_BY_TAG.items():
        tags |= dict.fromkeys(phrases.split(", "), tag)
    return tags
