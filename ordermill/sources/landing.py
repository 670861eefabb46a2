"""Read files of new orders from the landing zone.

An arrival is a row with ``ARRIVAL_COLUMNS`` and either the file's ``body`` or its ``path``. Unlike
a full extract, a landed file is validated record by record, so that one bad record does not block
the rest. The header is skipped without being parsed, and fields are mapped by position.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import csv_text
from ordermill.functions.items import ITEMS_TEXT
from ordermill.functions.sql import to_column_map, full_match, to_aliased_columns
from ordermill.operators.audit import audit, parse_items
from ordermill.operators.joins import merge_aggregates
from ordermill.schemas import AUDIT_COLUMNS, ORDER_COLUMNS
from ordermill.sources.csv_files import read_records

# Must match the entire relative path of an order file.
ORDER_FILE_PATTERN = ".*orders_.*[.]csv"
ARRIVAL_COLUMNS = ("file_id", "file_path", "arrived_at")


def deduplicate_arrivals(
    arrivals: DataFrame,
    loaded: DataFrame | None = None,
    pattern: str = ORDER_FILE_PATTERN,
) -> DataFrame:
    """Keep the earliest arrival per matching path, unless it or an earlier one is in ``loaded``.

    ``displaced_id`` identifies the loaded file that it supersedes. File content is not read.
    """
    min_arrival = F.expr("min(struct(arrived_at, file_id)) AS ours")
    earliest = (
        arrivals.where(full_match("file_path", pattern))
        .groupBy("file_path")
        .agg(min_arrival)
    )
    loaded = arrivals.where("false") if loaded is None else loaded
    existing = loaded.selectExpr("file_path", "struct(arrived_at, file_id) AS theirs")
    return (
        earliest.join(existing, "file_path", "left")
        .where("theirs IS NULL OR ours < theirs")
        .selectExpr(
            "ours.file_id",
            "file_path",
            "ours.arrived_at",
            "theirs.file_id displaced_id",
        )
    )


def landed_records(files: DataFrame) -> DataFrame:
    """Parse the files into records with audit columns and, if invalid, a ``rejection`` reason.

    The raw ``record`` text is kept only for rejected records.
    """
    if "body" in files.columns:
        records = files.withColumn(
            "record", F.explode(F.expr(csv_text.extract_data_records("body")))
        )
    else:
        records = read_records(files.select(*ARRIVAL_COLUMNS, "path"))
    fields = f"CASE WHEN {csv_text.is_well_formed_record('record')} THEN {csv_text.split_fields('record')} END"
    values = {
        name: csv_text.unquote(f"get(fields, {index})")
        for index, name in enumerate(ORDER_COLUMNS)
    }
    rejection = f"""
        CASE WHEN NOT is_valid_utf8(record) THEN 'broken_encoding'
             WHEN fields IS NULL THEN 'broken_quoting'
             WHEN size(fields) != {len(ORDER_COLUMNS)} THEN 'wrong_field_count'
             WHEN trim(order_items_raw) != '' THEN 'malformed_json' END"""
    load_metadata = {"rejection": rejection, "_loaded_at": "arrived_at"}
    return (
        records.select(*ARRIVAL_COLUMNS, "record")
        .withColumn("fields", F.expr(fields))
        .withColumns(to_column_map(values))
        .transform(audit)
        .transform(parse_items)
        .withColumns(to_column_map(load_metadata))
        .withColumn("record", F.expr("if(rejection IS NULL, NULL, record)"))
        .drop("fields", "order_items_raw")
    )


def select_accepted_records(records: DataFrame) -> DataFrame:
    """Return the valid records to load into the raw table, each with its source file."""
    accepted = records.where("rejection IS NULL")
    return accepted.select(
        "file_id", "file_path", *ORDER_COLUMNS, *AUDIT_COLUMNS, ITEMS_TEXT
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the raw text of each rejected record, with its source file and rejection reason."""
    # A record with an unclosed quote includes the file's trailing newline.
    text = F.regexp_replace("record", r"\r?\n\z", "").alias("record")
    return records.where("rejection IS NOT NULL").select(
        *ARRIVAL_COLUMNS, "rejection", text
    )


def file_load_history(
    arrivals: DataFrame,
    selected: DataFrame,
    records: DataFrame,
    pattern: str = ORDER_FILE_PATTERN,
) -> DataFrame:
    """Return one row per arrival with its load status and its loaded and rejected row counts."""
    counts = {
        "rows_loaded": "count_if(rejection IS NULL)",
        "rows_rejected": "count(rejection)",
    }
    per_file_dfs = [
        arrivals.select(*ARRIVAL_COLUMNS),
        selected.selectExpr("file_id", "true AS is_chosen"),
        records.groupBy("file_id").agg(*to_aliased_columns(counts)),
    ]
    status = f"""
        CASE WHEN NOT {full_match("file_path", pattern)} THEN 'ignored'
             WHEN is_chosen IS NULL THEN 'skipped'
             WHEN rows_loaded + rows_rejected = 0 THEN 'empty'
             WHEN rows_loaded = 0 THEN 'failed'
             WHEN rows_rejected > 0 THEN 'partial'
             ELSE 'loaded' END"""
    file_stats = merge_aggregates(per_file_dfs, ["file_id"]).fillna(0, list(counts))
    return file_stats.selectExpr(*ARRIVAL_COLUMNS, f"{status} AS status", *counts)
