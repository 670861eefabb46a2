"""Queries that read and validate a dataset's downloaded CSV extracts."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.partitions import repartition_small_scan
from ordermill.sources import downloads
from ordermill.sources.dataset import read_table
from ordermill.storage.warehouse import Warehouse


def read_extract_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the records of all valid downloads, and report rejected ones in ``refused_files``."""
    files = repartition_small_scan(read_table(spark, sf_dir, "extract_downloads"))
    rejects_table = Warehouse.scratch(spark).table("raw", "refused_files")
    return downloads.read_accepted_files(
        files, rejects_table.replace(downloads.find_rejected_files(files))
    )


def refused_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rejected downloads with their reasons, so that they can be requested again."""
    return downloads.find_rejected_files(
        repartition_small_scan(read_table(spark, sf_dir, "extract_downloads"))
    )


def extract_header_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each download's missing and extra header columns, and whether it has data records."""
    return downloads.check_extract_headers(
        read_table(spark, sf_dir, "extract_downloads")
    )
