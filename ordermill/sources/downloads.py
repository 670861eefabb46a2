"""Read downloaded CSV extracts, given one row per response with its ``http_status`` and ``body``.

Values are kept as strings, exactly as sent. Columns are resolved by name from each file's header.
A file is accepted or rejected as a whole, because a partial extract would look like missing orders.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import csv_text
from ordermill.functions.sql import to_column_map, literal
from ordermill.schemas import ORDER_COLUMNS

# File rejection reasons, in order of precedence.
FILE_DEFECTS = ("fetch_error", "bad_csv", "missing_columns")

_HTTP_SUCCESS_CONDITION = "(http_status < 400) IS TRUE"


def extract_records(
    downloads: DataFrame, columns: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """Return the records of all valid files, plus a placeholder row per file that yields none.

    A placeholder has ``is_record`` false and a ``defect``, unless the file simply has no records.
    Returning both in one DataFrame lets a load read, validate and stage its files in a single pass.
    """
    return _split(_add_defect(downloads, columns), columns)


def read_extract_files(
    downloads: DataFrame, columns: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """Return the records of all valid files, each with its ``download_id``."""
    return (
        extract_records(downloads, columns)
        .where("is_record")
        .select("download_id", *columns)
    )


def find_rejected_files(
    downloads: DataFrame, columns: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """Return the downloads that :func:`read_extract_files` rejects, each with its ``defect``."""
    rejected = _add_defect(downloads, columns).where("defect IS NOT NULL")
    return rejected.select(*downloads.columns, "defect").drop("body")


def read_accepted_files(
    downloads: DataFrame, rejected: DataFrame, columns: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """Read valid files without revalidating, using stored :func:`find_rejected_files` output."""
    accepted = _add_header_names(downloads.join(rejected, "download_id", "left_anti"))
    records = _split(accepted.selectExpr("*", "string(NULL) AS defect"), columns)
    return records.where("is_record").select("download_id", *columns)


def check_extract_headers(
    downloads: DataFrame, columns: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """Report missing and extra header columns per successful download, without parsing records."""
    expected = _array_literal(columns)
    checks = {
        "missing_columns": f"array_join(sort_array(array_except({expected}, names)), ',')",
        "extra_columns": f"array_join(sort_array(array_except(names, {expected})), ',')",
        "has_records": f"size(names) > 0 AND {csv_text.has_second_record('body')}",
    }
    return (
        _add_header_names(downloads.where(_HTTP_SUCCESS_CONDITION))
        .withColumns(to_column_map(checks))
        .select("download_id", "run_at", *checks)
        .withColumn("is_acceptable", F.expr("missing_columns = '' AND has_records"))
    )


def _split(validated: DataFrame, columns: Sequence[str]) -> DataFrame:
    valid_records = (
        f"CASE WHEN defect IS NULL THEN {csv_text.extract_data_records('body')} END"
    )
    metadata_cols = [
        name for name in validated.columns if name not in ("body", "header", "names")
    ]
    values = csv_text.extract_column_values(columns, "places", "fields")
    return (
        validated.selectExpr(
            *metadata_cols,
            f"{csv_text.find_column_positions(columns, 'names')} AS places",
            "body",
        )
        .selectExpr(
            *metadata_cols, "places", f"explode_outer({valid_records}) AS record"
        )
        .withColumn("fields", F.expr(csv_text.split_fields("record")))
        .withColumns(to_column_map({"is_record": "record IS NOT NULL", **values}))
        .select(*metadata_cols, "is_record", *columns)
    )


def _add_header_names(downloads: DataFrame) -> DataFrame:
    """Add ``header`` and its column ``names``. The body of an error response is never parsed."""
    header = f"CASE WHEN {_HTTP_SUCCESS_CONDITION} THEN {csv_text.extract_first_record('body')} END"
    names = csv_text.parse_header("header")
    return downloads.withColumn("header", F.expr(header)).withColumn(
        "names", F.expr(names)
    )


def _add_defect(downloads: DataFrame, columns: Sequence[str]) -> DataFrame:
    defect = f"""
        CASE WHEN NOT {_HTTP_SUCCESS_CONDITION} THEN 'fetch_error'
             WHEN NOT {csv_text.is_well_formed_file("body", "greatest(size(names), 1)")} THEN 'bad_csv'
             WHEN size(array_except({_array_literal(columns)}, names)) > 0 THEN 'missing_columns'
        END"""
    return _add_header_names(downloads).withColumn("defect", F.expr(defect))


def _array_literal(names: Sequence[str]) -> str:
    return f"array({', '.join(map(literal, names))})"
