"""Test the scalar SQL expressions against known values and Python's standard library parsers.

The malformed numbers, JSON and CSV are synthetic.
"""

import csv
import hashlib
import io
import json
import random
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import product

from ordermill.functions import casts, contacts, csv_text, dates, items, keys
from ordermill.functions.sql import literal
from ordermill.session import create_local_dataframe


def evaluate_expression(spark, expression, texts):
    """Evaluate a SQL expression over the column ``text`` and map each input to its result."""
    df = create_local_dataframe(spark, [(text,) for text in texts], "text string")
    return dict(df.repartition(2).selectExpr("text", expression).collect())


def test_to_date_parses_only_valid_dates_in_exact_format(spark):
    valid = {"2024-02-29": date(2024, 2, 29), "  2025-12-31 ": date(2025, 12, 31)}
    invalid = [
        None,
        "",
        "2025",
        "2025-01",
        "2025-1-6",
        "2025-02-29",
        "2025-01-06 tbc",
        "\t2025-01-06",
    ]
    expected = valid | dict.fromkeys(
        [*invalid, "2025-01-06T10:00", "2025-01-06\n", "0000-01-01"]
    )
    assert evaluate_expression(spark, casts.to_date("text"), expected) == expected


def test_to_money_rounds_half_away_from_zero_and_returns_null_for_invalid_input(spark):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        " +.5 ": "0.5",
        "7.": "7",
        "12e-1": "1.2",
    }
    valid |= {
        "9999999999.994": "9999999999.99",
        "1e-999999999": "0",
        "0" * 60 + "1": "1",
    }
    invalid = [
        None,
        "",
        ".",
        "1,5",
        "$5",
        "５",
        "5\t",
        "NaN",
        "1e",
        "9999999999.995",
        "1e999999999",
    ]
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert evaluate_expression(spark, casts.to_money("text"), expected) == expected


def test_to_quantity_rounds_instead_of_truncating(spark):
    expected = {
        "2.7": 3,
        "-2.5": -3,
        "0.49": 0,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
    }
    assert evaluate_expression(spark, casts.to_quantity("text"), expected) == expected


def test_contact_patterns_require_full_match(spark):
    phones = {
        "+47-220011": True,
        "+47-220011\n": False,
        " +47-220011": False,
        None: None,
    }
    phones |= {"+47-22001": False, "+4712-220011": False, "+47-22001100110": False}
    emails = {
        "a.b+c@shop.test": True,
        "a@shop.test\n": False,
        "a@b.c": False,
        "n/a": False,
    }
    assert evaluate_expression(spark, contacts.is_valid_phone("text"), phones) == phones
    assert evaluate_expression(spark, contacts.is_valid_email("text"), emails) == emails


def test_well_formed_placeholder_email_is_invalid(spark):
    predicate = contacts.is_valid_email("text", placeholders=["none@shop.test"])
    expected = {"none@shop.test": False, "ola@shop.test": True}
    assert evaluate_expression(spark, predicate, expected) == expected


def test_weeks_start_on_monday_across_year_boundary(spark):
    expected = {
        "2023-01-01": date(2022, 12, 26),
        "2023-01-02": date(2023, 1, 2),
        None: None,
    }
    assert (
        evaluate_expression(spark, dates.week_start("date(text)"), expected) == expected
    )


def test_timestamp_to_date_conversion_uses_utc(spark):
    expected = {
        "2026-06-01T00:00:00Z": date(2026, 6, 1),
        "1969-12-31T23:59:59Z": date(1969, 12, 31),
    }
    assert (
        evaluate_expression(spark, dates.utc_date("timestamp(text)"), expected)
        == expected
    )


def test_timestamp_round_trips_through_microseconds():
    timestamp = datetime(2026, 6, 1, 3, 2, 1, 999_999, tzinfo=UTC)
    assert dates.from_micros(dates.to_micros(timestamp)) == timestamp


def test_row_hash_preserves_whitespace_and_treats_null_as_empty(spark):
    hashes = evaluate_expression(spark, keys.row_hash(["text", "'x'"]), [" Zoë ", None])
    assert hashes == {
        " Zoë ": hashlib.sha256(" Zoë \x1fx".encode()).hexdigest(),
        None: hashlib.sha256(b"\x1fx").hexdigest(),
    }


def test_surrogate_keys_are_unique_for_distinct_inputs(spark):
    key_parts = list(product([None, "", "-", "1", "1:1", "a", "a-1", "1-1"], repeat=2))
    df = create_local_dataframe(spark, key_parts, "a string, b string")
    assert len(set(df.selectExpr(keys.surrogate_key(["a", "b"])).collect())) == len(
        key_parts
    )


def test_literals_preserve_quotes_and_backslashes(spark):
    text = "it's a \\' \\n \"test\""
    assert spark.sql(f"SELECT {literal(text)}").first()[0] == text


def is_strict_json(text):
    def reject(_):
        raise ValueError

    def reject_duplicate_keys(pairs):
        return dict(pairs) if len(dict(pairs)) == len(pairs) else reject(pairs)

    try:
        json.loads(text, object_pairs_hook=reject_duplicate_keys, parse_constant=reject)
    except ValueError:
        return False
    return True


def test_json_validation_matches_strict_stdlib_parser(spark):
    tokens = [*"[]{}, 1", '"a":', '"]"', "'a'", "null", "NaN", '{"a":1}', "[]"]
    rng = random.Random(5)
    texts = {"".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(8000)}
    texts |= {'{"a":1,"a":2}', '[{"a":{"b":1,"b":1}}]', '1,"b":2', "01", "[1]\n"}
    parsed = evaluate_expression(
        spark, f"{items.parse_json('text')} IS NOT NULL", texts
    )
    assert [text for text in texts if parsed[text] != is_strict_json(text)] == []


def parse_csv_with_stdlib(body):
    try:
        return [
            record for record in csv.reader(io.StringIO(body), strict=True) if record
        ]
    except csv.Error:
        return None


def test_csv_parsing_matches_stdlib_parser(spark):
    tokens = ["a", "é ", ",", ",", '"', '""', '"x,\ny"', "\n", "\r\n", "\\"]
    rng = random.Random(6)
    bodies = {"".join(rng.choices(tokens, k=rng.randint(0, 10))) for _ in range(4000)}
    fields_expr = f"transform({csv_text.split_fields('record')}, field -> {csv_text.unquote('field')})"
    header = csv_text.extract_first_record("text")
    data_records = csv_text.extract_data_records("text")
    records = f"array_compact(array_prepend({data_records}, {header}))"
    is_well_formed = (
        f"forall({records}, record -> {csv_text.is_well_formed_record('record')})"
    )
    rows_expr = f"transform({records}, record -> {fields_expr})"
    parsed = evaluate_expression(
        spark, f"if({is_well_formed}, {rows_expr}, NULL)", bodies
    )
    assert [
        body for body in bodies if parsed[body] != parse_csv_with_stdlib(body)
    ] == []


def test_large_csv_field_does_not_overflow_stack(spark):
    body = 'a,b\n1,"' + 'x"",\n' * 200_000 + '"\n' + "2,3\n" * 100_000
    is_well_formed = csv_text.is_well_formed_file("text", "2")
    records = csv_text.extract_data_records("text")
    summary_expr = f"struct({is_well_formed}, size({records}))"
    assert evaluate_expression(spark, summary_expr, [body])[body] == (True, 100_001)
