import os
from pathlib import Path

import pytest

from ordermill.metrics.layer import MetricLayer
from ordermill.plans.build import build_mart_tables
from ordermill.session import get_session
from ordermill.storage.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import line, build_model_relations, order, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        # Test tasks are too small to benefit from large memory pages or the optimizing JIT.
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from UTC to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session")
def datasets(tmp_path_factory):
    """Map names to paths for the provided datasets, a small edge-case dataset and an empty one."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "sf0.001": str(data_dir / "sf0.001"),
        "sf0.01": str(data_dir / "sf0.01"),
        "awkward": write_dataset(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
        ),
        "empty": write_dataset(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="session")
def shop(spark):
    """Build a metric layer over three synthetic customers.

    Jon has no contact details, and Kim's order has no line items.
    """
    orders = [
        order("S1", [line(), line(quantity=3)], customer_name="Ida", order_total="40"),
        order("S2", [line("B1", 1, 50, "Tray")], customer_name="Ida", order_total="50")
        | {"order_date": "2026-04-01"},
        order(
            "S3",
            [line(quantity=5)],
            customer_id="K2",
            customer_name="Jon",
            order_total="50",
        )
        | {"customer_phone": "", "customer_email": ""},
        order("S4", [], customer_id="K3", customer_name="Kim"),
    ]
    return MetricLayer(
        build_mart_tables(
            Warehouse.scratch(spark), build_model_relations(spark, orders)
        )
    )
