"""Read CSV extracts record by record, so that files of any size are supported.

Spark's built-in CSV reader silently repairs malformed quoting and line endings. Instead, Spark
lists the files, a task streams each one and splits it into records, and fields are parsed with the
same strict rules as downloads. Storage must be readable by Arrow: mounted, HDFS, S3, GCS or Azure.
"""

import codecs
import re
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.errors import InvalidExtractError
from ordermill.functions import csv_text
from ordermill.functions.sql import to_column_map, to_aliased_columns
from ordermill.operators.audit import require_columns
from ordermill.operators.joins import skew_aware_join
from ordermill.schemas import ORDER_COLUMNS
from ordermill.session import ship_library, get_shuffle_partitions
from ordermill.storage.folders import Folder, arrow_location, checkpoint

# By default, a file stream ignores files more than a week older than the newest one it has seen.
INCLUDE_OLD_FILES_OPTIONS = {"maxFileAge": "36500d"}
BLOCK_BYTES = 1 << 20
_RECORD_PATTERN = re.compile(csv_text.NEXT_RECORD.encode())


def read_extract(
    spark: SparkSession, paths: str | Sequence[str], multiline: bool = True
) -> DataFrame:
    """Read CSV files using each file's own header. Values are kept verbatim and are never null.

    An empty file or a missing column raises immediately. A record with malformed quoting, the
    wrong field count or invalid UTF-8 fails the job that reads it. If no field contains a line
    break, pass ``multiline=False`` so that large files are split across tasks.
    """
    paths = [paths] if isinstance(paths, str) else paths
    files = _read_file_headers(spark, paths)
    if invalid_file := files.where("array_contains(places, -1)").first():
        missing = ", ".join(
            name for name, i in zip(ORDER_COLUMNS, invalid_file.places) if i < 0
        )
        raise InvalidExtractError(f"{invalid_file.path} lacks the columns {missing}")
    raise_expr = "raise_error(concat('broken record in ', path, ': ', left(record, 200))) IS NULL"
    records = _split_fields(files, paths, multiline)
    return records.where(f"if(defect IS NULL, true, {raise_expr})").select(
        *ORDER_COLUMNS
    )


def read_records_with_defects(
    spark: SparkSession, paths: Sequence[str], multiline: bool = True
) -> DataFrame:
    """Like :func:`read_extract`, but report errors in a ``defect`` column, as for downloads."""
    files = _read_file_headers(spark, paths)
    header_defect = "if(array_contains(places, -1), 'missing_columns', NULL) AS defect"
    records = _split_fields(files, paths, multiline).withColumn(
        "is_record", F.lit(True)
    )
    headers = files.selectExpr("false AS is_record", header_defect)
    return records.drop("path", "record").unionByName(headers, allowMissingColumns=True)


def read_records(files: DataFrame) -> DataFrame:
    """Return one row per non-header ``record`` of each file at ``path``, with the input columns."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_row in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            with _open(file_row["path"][0].as_py()) as stream:
                for chunk_index, records in enumerate(split_records(stream)):
                    values = pa.array(
                        records[1:] if chunk_index == 0 else records, pa.binary()
                    )
                    yield file_row.take(pa.repeat(0, len(values))).append_column(
                        "record", values
                    )

    ship_library(files.sparkSession)
    repartitioned = files.repartition(get_shuffle_partitions(files.sparkSession))
    records = repartitioned.mapInArrow(
        read_partition, f"{files.schema.toDDL()}, record binary"
    )
    return records.withColumn("record", F.col("record").cast("string"))


def split_records(
    stream: BinaryIO, block_bytes: int = BLOCK_BYTES
) -> Iterator[list[bytes]]:
    """Yield a file's records in non-empty lists, buffering one block at a time."""
    buffer = stream.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)
    while block := stream.read(max(block_bytes, len(buffer))):
        buffer += block
        *complete_matches, last_match = list(_RECORD_PATTERN.finditer(buffer)) or [None]
        if complete_matches:
            yield [match[1] for match in complete_matches]
        # The last record may continue in the next block.
        buffer = buffer[last_match.start(1) :] if last_match else b""
    if remaining := _RECORD_PATTERN.findall(buffer):
        yield remaining


def write_extract(
    extract: DataFrame, folder: str, records_per_file: int = 100_000
) -> None:
    """Write orders to a new folder of CSV files in the shop's dialect, e.g. to resend them."""
    writer = require_columns(extract).write.option(
        "maxRecordsPerFile", records_per_file
    )
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    writer.csv(folder, header=True, escape='"', **whitespace_options)


def stream_landing_folder(
    spark: SparkSession, folder: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream one row per file that arrives anywhere under ``folder``, without reading its content.

    ``file_path`` is relative to the folder, and the modification time is used as the arrival time.
    """
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = spark.readStream.format("binaryFile").schema(schema)
    reader = reader.options(recursiveFileLookup=True, **INCLUDE_OLD_FILES_OPTIONS)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    absolute_path = F.regexp_replace("path", "^[^:/]+:(//[^/]*)?", "")
    relative_path = F.substr(
        absolute_path, F.lit(len(Folder(spark, folder).absolute_path()) + 2)
    )
    return reader.load(folder).select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        relative_path.alias("file_path"),
        F.col("modificationTime").alias("arrived_at"),
        "path",
    )


def _read_file_headers(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return each file's ``header``, field count (``width``) and column positions (``places``)."""
    files = spark.read.format("binaryFile").load(list(paths))
    # Spark skips zero-byte files, which would hide missing orders.
    if empty_count := len(files._jdf.inputFiles()) - files.where("length > 0").count():
        raise InvalidExtractError(f"{empty_count} of the extract's files are empty")

    @F.arrow_udf("binary")
    def read_header_udf(file_paths: pa.Array) -> pa.Array:
        return pa.array(map(_read_header, file_paths.to_pylist()), pa.binary())

    ship_library(spark)
    headers = files.select(
        "path", "_metadata.file_path", read_header_udf("path").cast("string")
    )
    positions = csv_text.find_column_positions(ORDER_COLUMNS, "names")
    return checkpoint(
        headers.toDF("path", "uri", "header")
        .withColumn("names", F.expr(csv_text.parse_header("header")))
        .withColumns(
            to_column_map({"width": "greatest(size(names), 1)", "places": positions})
        )
    )


def _split_fields(files: DataFrame, paths: Sequence[str], multiline: bool) -> DataFrame:
    if multiline:
        records = read_records(files.select("path", "width", "places"))
    else:
        record_expr = r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS record"
        lines = files.sparkSession.read.text(list(paths), lineSep="\n")
        lines = lines.selectExpr("_metadata.file_path AS uri", record_expr)
        records = skew_aware_join(lines, files, ["uri"]).where(
            "record NOT IN ('', header)"
        )
    is_valid = (
        f"is_valid_utf8(record) AND {csv_text.is_well_formed_file('record', 'width')}"
    )
    # The explode stops a filter on the defect column from validating each record a second time.
    fields = f"explode(array(CASE WHEN {is_valid} THEN {csv_text.split_fields('record')} END))"
    defect = {"defect": "if(fields IS NULL, 'bad_csv', NULL)"}
    values = to_aliased_columns(
        defect | csv_text.extract_column_values(ORDER_COLUMNS, "places", "fields")
    )
    return records.withColumn("fields", F.expr(fields)).select(
        "path", "record", *values
    )


def _read_header(path: str) -> bytes | None:
    with _open(path) as stream:
        return next(split_records(stream, block_bytes=4096), [None])[0]


def _open(path: str) -> BinaryIO:
    file_system, location = arrow_location(path)
    return file_system.open_input_stream(location)
