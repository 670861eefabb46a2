"""Register tables and views in the Spark catalog, with model descriptions as comments."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from ordermill.descriptions import RELATION_DESCRIPTIONS, get_column_descriptions
from ordermill.errors import TableNameConflictError
from ordermill.functions.sql import literal
from ordermill.storage.folders import Folder


def set_table_location(name: str, folder: Folder, schema: StructType) -> None:
    """Point the external table ``name`` at a folder, atomically if its schema is unchanged.

    Raises if ``name`` is a managed table, since dropping it would delete its files.
    """
    spark = folder.spark
    location = f"LOCATION {literal(folder.path)}"
    descriptions = get_column_descriptions(_unqualified_name(name))
    comments = {
        column: {"comment": description} for column, description in descriptions.items()
    }
    fields = [
        StructField(f.name, f.dataType, metadata=comments.get(f.name)) for f in schema
    ]
    columns_ddl = StructType(fields).toNullable().toDDL()
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise TableNameConflictError(
                f"{name} is no external table; choose another target"
            )
        if spark.table(name).schema.toDDL() == columns_ddl:
            spark.sql(f"ALTER TABLE {name} SET {location}")
            return
        spark.sql(f"DROP TABLE {name}")
    comment = _comment_clause(RELATION_DESCRIPTIONS.get(_unqualified_name(name)))
    spark.sql(f"CREATE TABLE {name} ({columns_ddl}) USING parquet {comment} {location}")


def create_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace the view ``name``."""
    comments_ddl = ""
    if descriptions := get_column_descriptions(_unqualified_name(name)):
        columns = (
            f"{col} {_comment_clause(descriptions.get(col))}"
            for col in spark.sql(query).columns
        )
        comments_ddl = f"({', '.join(columns)}) {_comment_clause(RELATION_DESCRIPTIONS[_unqualified_name(name)])}"
    spark.sql(f"CREATE OR REPLACE VIEW {name} {comments_ddl} AS {query}")


def _unqualified_name(name: str) -> str:
    return name.rpartition(".")[2]


def _comment_clause(text: str | None) -> str:
    return f"COMMENT {literal(text)}" if text else ""
