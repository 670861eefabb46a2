"""Helpers for building test inputs and comparing results. All names and contacts are synthetic."""

import csv
import io
import json
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from ordermill import plain_sql, schemas
from ordermill.models.catalog import RAW, Relations
from ordermill.models.raw import orders_raw
from ordermill.session import create_local_dataframe
from ordermill.sources.dataset import DECLARED_SCHEMAS
from ordermill.storage.warehouse import Warehouse

TABLE_SCHEMAS = {"order_extract": schemas.ORDER_SCHEMA, **DECLARED_SCHEMAS}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def get_run_timestamp(run_number):
    """Return the timestamp of a nightly run; run 0 is on 2026-06-01."""
    return datetime(2026, 6, 1, 2, 30, 0, 250, tzinfo=UTC) + timedelta(days=run_number)


def line(product_id="A1", quantity=1, price=10, name="Kettle"):
    return {
        "product_id": product_id,
        "product_name": name,
        "quantity": quantity,
        "price": price,
    }


def order(order_id, lines=None, **overrides):
    """Build a valid order record with a total of 10, then apply any field overrides."""
    return {
        "customer_id": "K1",
        "customer_name": "Ola Nord",
        "customer_phone": '"+47-2200110"',
        "customer_email": "Ola@Shop.Test",
        "order_id": order_id,
        "order_date": "2025-03-05",
        "order_total": "10",
        "order_items": json.dumps([line()] if lines is None else lines),
    } | overrides


def build_csv_body(orders, columns=schemas.ORDER_COLUMNS, ending="\n"):
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=ending)
    writer.writerow(columns)
    writer.writerows([row.get(name) for name in columns] for row in orders)
    return buffer.getvalue()


def create_arrow_table(name, rows):
    """Create an Arrow table from dicts or tuples, using the named dataset table's schema."""
    fields = [column.split() for column in TABLE_SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(spark, name, rows):
    records = create_arrow_table(name, rows).to_pylist()
    return create_local_dataframe(
        spark, [tuple(row.values()) for row in records], TABLE_SCHEMAS[name]
    )


def build_model_relations(spark, orders):
    return Relations(
        {
            RAW: orders_raw(
                create_df(spark, "order_extract", orders), get_run_timestamp(0)
            )
        }
    )


def write_dataset(folder, tables):
    for name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def simulate_restart(warehouse):
    """Return a new warehouse with the catalog cleared and files intact, as on a restart without a metastore."""
    spark = warehouse.spark
    for schema in spark.catalog.listDatabases(f"{warehouse.target}_*"):
        for table in spark.catalog.listTables(schema.name):
            if not table.isTemporary:
                object_type = "VIEW" if table.tableType == "VIEW" else "TABLE"
                spark.sql(f"DROP {object_type} {schema.name}.{table.name}")
    return Warehouse(spark, warehouse.root.path, warehouse.target, warehouse.buckets)


class Stopped(Exception):
    """Raised to simulate an application crash."""


def inject_commit_failure(table, after=0):
    """Let ``table`` commit ``after`` more times, and then fail between writing and committing."""
    original_commit = table._commit
    remaining_commits = iter(range(after))

    def commit_or_fail(*args):
        if next(remaining_commits, None) is None:
            raise Stopped(table.name)
        original_commit(*args)

    table._commit = commit_or_fail


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def run_jobs_concurrently(request, job):
    """Run ``job`` on the parameters of each selected test in the module that uses the calling fixture.

    Small Spark jobs mostly wait, so they run concurrently. Yields futures keyed by parameter values.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    module_tests = [test for test in tests if test.module is request.module]
    cases = [tuple(test.callspec.params.values()) for test in module_tests]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


def run_sql(folder, statement):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def to_row_multiset(table):
    """Return the rows of an Arrow table as a multiset, with floats rounded to ten significant digits."""

    def round_float(value):
        return float(f"{value:.10g}") if isinstance(value, float) else value

    return Counter(tuple(map(round_float, row.values())) for row in table.to_pylist())


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, with nulls first and timezone-aware timestamps."""
    table = df.selectExpr(*columns or "*").toArrow()
    return sorted(
        to_row_multiset(table).elements(),
        key=lambda row: [(v is not None, v) for v in row],
    )


def run_reference_sql(folder, name, **options):
    """Run the library's named reference SQL statement in DuckDB and return an Arrow table."""
    return run_sql(folder, plain_sql.render_sql(name, **options))


def assert_same_rows(actual, expected):
    """Compare two Arrow tables as multisets, and show a few of the rows that differ."""
    assert actual.column_names == expected.column_names
    actual_rows = to_row_multiset(actual)
    expected_rows = to_row_multiset(expected)
    assert (
        list(actual_rows - expected_rows)[:5],
        list(expected_rows - actual_rows)[:5],
    ) == ([], [])
