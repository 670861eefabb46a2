"""Build a data dictionary of the warehouse for analysts who are new to the data."""

from pyspark.sql import DataFrame

from ordermill.metrics.model import MetricModel
from ordermill.models.catalog import LAYERS
from ordermill.plans.build import list_relations, read_model
from ordermill.quality.checks import Suite
from ordermill.quality.suites import ALL_CHECKS
from ordermill.session import create_local_dataframe
from ordermill.storage.warehouse import Warehouse

_ENTRY_SCHEMA = (
    "kind string, relation string, name string, data_type string, description string"
)


def build_model_catalog(warehouse: Warehouse, suite: Suite = ALL_CHECKS) -> DataFrame:
    """Return one row for each documented relation, column, metric, dimension and check.

    Relations and columns come from Spark's catalog, and metrics and dimensions from the published
    metric model. Relation rows include ``row_count``, and column rows include ``data_type``.
    """
    entries = []
    for relation, layer in LAYERS.items():
        table = warehouse.spark.catalog.getTable(warehouse.name(layer, relation))
        entries.append(("relation", relation, relation, None, table.description))
        for field in read_model(warehouse, relation).schema:
            column_info = (
                field.name,
                field.dataType.simpleString(),
                field.metadata.get("comment"),
            )
            entries.append(("column", relation, *column_info))
        for check in suite.get(relation, ()):
            entries.append(
                ("check", relation, check.check_type, None, check.description)
            )
    model = MetricModel.published_in(warehouse)
    for kind, definitions in (
        ("metric", model.metrics),
        ("dimension", model.dimensions),
    ):
        for definition in definitions:
            relation = model.entity(definition.entity).relation
            entries.append(
                (kind, relation, definition.name, None, definition.description)
            )

    documented = create_local_dataframe(warehouse.spark, entries, _ENTRY_SCHEMA).where(
        "description != ''"
    )
    row_counts = list_relations(warehouse).selectExpr(
        "'relation' AS kind", "relation", "row_count"
    )
    catalog = documented.join(row_counts, ["kind", "relation"], "left")
    return catalog.select(
        "kind", "relation", "name", "data_type", "row_count", "description"
    )
