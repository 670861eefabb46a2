"""Parsing for the JSON array of order line items, which is stored as a variant.

A variant sorts keys, drops trailing zeros, and stores scientific notation and long numbers as
doubles. The rare orders this could affect keep their raw JSON alongside the variant and are parsed
from the raw JSON instead.
"""

from collections.abc import Sequence

from ordermill.functions.casts import to_money, to_quantity
from ordermill.functions.sql import literal, to_select_list

# Maps the line item JSON keys used by the models to their column names.
LINE_COLUMNS = {
    "product_id": "product_id",
    "product_name": "product_name",
    "quantity": "quantity",
    "price": "unit_price",
}
ITEM_KEYS = tuple(LINE_COLUMNS)
NUMERIC_KEYS = ("quantity", "price")
ITEMS_TEXT = "_items_text"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+"
_NUMERIC_CHAR = "[-+.eE0-9]"
# Matches nested values, long or scientific numbers, and decimals whose exact text may be a name.
_LOSSY_VALUE_PATTERN = (
    r":(?:\s*+(?:[\[{]|[-0-9.]{38}|[-0-9.]++[eE])"
    r'|(?<!"price":|"quantity":)\s*+(?:-0|[-0-9]++\.))'
)
# A Unicode noncharacter, reserved for internal use. Tags strings that were originally numbers.
_NUMBER_MARKER = "\ufdd0"


def parse_json(text: str) -> str:
    """Parse text as a variant; null unless it is exactly one strict JSON value.

    Spark stops parsing after the first value and ignores trailing content. In the common case, an
    array whose only closing bracket is its last character, there can be no trailing content. Any
    other text is a single value if it parses as one when wrapped in both an array and an object.
    """
    is_flat_array = (
        f"(startswith({text}, '[') AND substring_index({text}, ']', 1) || ']' = {text})"
    )
    is_single_value = (
        f"json_array_length(concat('[', {text}, ']')) = 1"
        f""" AND try_parse_json(concat('{{"value":', {text}, '}}')) IS NOT NULL"""
    )
    return f"try_parse_json(CASE WHEN {is_flat_array} OR ({is_single_value}) THEN {text} END)"


def quote_long_numbers(text: str) -> str:
    """Quote JSON numbers near or above 1,000 digits, which Spark would otherwise reject."""
    prefix = rf'(?:{_STRING}|(?!{_NUMERIC_CHAR}{{900}})[^"])*+'
    pattern = literal(rf"\G({prefix})({_NUMBER})(?!{_NUMERIC_CHAR}|\s*:)")
    has_long_number = f"octet_length({text}) >= 900 AND {text} RLIKE '[0-9]{{250}}'"
    return f"""if({has_long_number}, regexp_replace({text}, {pattern}, '$1"$2"'), {text})"""


def raw_text_if_lossy(text: str) -> str:
    """Return the raw JSON if variant conversion may alter a line item field; otherwise null."""
    return f"CASE WHEN {text} RLIKE {literal(_LOSSY_VALUE_PATTERN)} THEN {text} END"


def is_malformed(text: str) -> str:
    """Check whether the text is malformed JSON. Null and blank count as missing, not malformed."""
    return f"(coalesce(trim({text}), '') != '' AND {parse_json(quote_long_numbers(text))} IS NULL)"


def item_count(items: str = "order_items") -> str:
    """Return the array length; null for non-arrays. Casting to booleans avoids copying elements."""
    return f"cast(array_size(try_cast({items} AS array<boolean>)) AS bigint)"


def items_as_variants(items: str = "order_items") -> str:
    """Cast the items to an array of variants; null for non-arrays."""
    return f"try_cast({items} AS array<variant>)"


def items_as_string_structs(
    items: str = "order_items",
    keys: Sequence[str] = ITEM_KEYS,
    raw_json: str = ITEMS_TEXT,
) -> str:
    """Cast the items to an array of structs with a string field for each of ``keys``.

    Column pruning does not apply inside this cast, so request only the keys you need.
    """
    fields = ", ".join(f"{key}: string" for key in keys)
    parsed = f"try_cast({items} AS array<struct<{fields}>>)"
    return f"if({raw_json} IS NULL, {parsed}, {_extract_raw_values(parsed, raw_json, keys)})"


def parse_line_fields(item: str, keys: Sequence[str] = ITEM_KEYS) -> dict[str, str]:
    """Parse one element of :func:`items_as_string_structs` into typed line item columns."""
    typed_exprs = {
        "product_id": f"trim({item}.product_id)",
        "product_name": f"trim({item}.product_name)",
        "quantity": to_quantity(f"{item}.quantity"),
        "price": to_money(f"{item}.price"),
    }
    return {LINE_COLUMNS[key]: typed_exprs[key] for key in keys}


def json_type(value: str) -> str:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    return f"""
        CASE substring_index(schema_of_variant({value}), '<', 1)
            WHEN 'STRING' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'VOID' THEN 'null'
            WHEN 'ARRAY' THEN 'array'
            WHEN 'OBJECT' THEN 'object'
            ELSE 'number'
        END"""


def _extract_raw_values(parsed: str, raw_json: str, keys: Sequence[str]) -> str:
    """Extract ``keys`` from raw JSON, parsing numbers as tagged strings to preserve their text."""
    number_pattern = literal(rf'\G((?:{_STRING}|[^"0-9-]++)*+)({_NUMBER})')
    tagged_json = (
        f"""regexp_replace({raw_json}, {number_pattern}, '$1"{_NUMBER_MARKER}$2"')"""
    )
    tag_pattern = literal(f'"{_NUMBER_MARKER}([^"]*)"|^{_NUMBER_MARKER}')
    fields = {
        key: f"regexp_replace(get_json_object(json, '$.{key}'), {tag_pattern}, '$1')"
        for key in keys
    }
    item_struct = f"if(object IS NULL, NULL, struct({to_select_list(fields)}))"
    return f"zip_with({parsed}, from_json({tagged_json}, 'array<string>'), (object, json) -> {item_struct})"
