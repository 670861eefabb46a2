"""Model registry: each model's layer, dependencies and materialization."""

from collections.abc import Callable, Mapping
from threading import RLock
from typing import NamedTuple

from pyspark.sql import DataFrame

from ordermill.models import marts, staging
from ordermill.operators.lines import build_fanout_lines, build_additive_lines
from ordermill.operators.repeats import RepeatedIds

RAW = "orders_raw"


class Model(NamedTuple):
    """A derived relation, materialized as a view if ``view`` is set and as a table otherwise."""

    layer: str
    inputs: tuple[str, ...]
    derive: Callable[..., DataFrame]
    view: Callable[..., str] | None = None
    date_column: str | None = None


MODELS = {
    "stg_customers": Model(
        "staging", (RAW,), staging.stg_customers, staging.stg_customers_view
    ),
    "stg_orders": Model("staging", (RAW,), staging.stg_orders, staging.stg_orders_view),
    "stg_order_items": Model(
        "staging",
        ("stg_orders",),
        staging.stg_order_items,
        staging.stg_order_items_view,
    ),
    "dim_customer": Model("marts", ("stg_customers",), marts.dim_customer),
    "fct_order_item": Model(
        "marts",
        ("stg_order_items", "stg_orders"),
        marts.fct_order_item,
        date_column="order_date",
    ),
    "fct_order": Model(
        "marts",
        ("stg_orders", "fct_order_item"),
        marts.fct_order,
        date_column="order_date",
    ),
    "agg_weekly_product_sales": Model(
        "marts",
        ("fct_order_item",),
        marts.agg_weekly_product_sales,
        marts.agg_weekly_product_sales_view,
    ),
}
LAYERS = {RAW: "raw"} | {name: model.layer for name, model in MODELS.items()}
MART_TABLES = tuple(name for name, model in MODELS.items() if model.view is None)


class Relations(dict[str, DataFrame]):
    """DataFrames keyed by relation name. Missing relations are derived lazily from their inputs.

    Both fact tables are derived row by row, except for the few orders with duplicate ids. Set
    ``has_unique_order_ids`` once uniqueness has been verified to skip duplicate detection.
    With ``strict`` set, an unparseable quantity or price fails the line fact build.
    """

    def __init__(
        self, initial: Mapping[str, DataFrame] | None = None, **kwargs: DataFrame
    ) -> None:
        super().__init__(initial or {}, **kwargs)
        self.has_unique_order_ids = False
        self.strict = False
        self._repeats: RepeatedIds | None = None
        self._parts: tuple[DataFrame, DataFrame] | None = None
        self._counting = RLock()

    def __missing__(self, name: str) -> DataFrame:
        self[name] = self.derive(name)
        return self[name]

    @property
    def repeats(self) -> RepeatedIds:
        """Duplicate order ids in ``stg_orders``, computed once under a lock on first access."""
        with self._counting:
            self._repeats = self._repeats or RepeatedIds.among(self["stg_orders"])
        return self._repeats

    def derive(self, name: str) -> DataFrame:
        """Build a model from its inputs, ignoring any existing entry for ``name``."""
        if name == "fct_order_item":
            return self.line_fact()
        if name == "fct_order":
            return self.order_fact()
        model = MODELS[name]
        return model.derive(*(self[source] for source in model.inputs))

    def line_fact(self) -> DataFrame:
        """Build the line fact, joining only the orders with duplicate ids."""
        if self.has_unique_order_ids or not self.repeats.n_pairs:
            return marts.build_line_fact_from_unique_orders(
                self["stg_orders"], self.strict
            )
        unique_df, duplicate_df = self._single_and_shared()
        lines = staging.stg_order_items(duplicate_df, self.strict)
        joined = marts.fct_order_item(lines, duplicate_df, self.repeats)
        return marts.build_line_fact_from_unique_orders(unique_df, self.strict).union(
            joined
        )

    def order_fact(self) -> DataFrame:
        """Build the order fact without computing the line fact."""
        if self.has_unique_order_ids or not self.repeats.n_pairs:
            return marts.build_order_fact_from_unique_orders(self["stg_orders"])
        unique_df, duplicate_df = self._single_and_shared()
        joined = marts.fct_order(duplicate_df, build_fanout_lines(duplicate_df))
        return marts.build_order_fact_from_unique_orders(unique_df).union(joined)

    def ordered_products(self) -> DataFrame:
        """Return the staged lines, parsing only ``product_id`` to avoid reading other item keys."""
        return staging.stg_order_items(self["stg_orders"], keys=["product_id"])

    def lines(self, *columns: str) -> DataFrame:
        """Return a substitute for the line fact, for reports that only sum it by ``columns``."""
        unique_df, duplicate_df = self.repeats.split(
            self["stg_orders"].where("order_id IS NOT NULL")
        )
        return build_additive_lines(unique_df, *columns).union(
            build_fanout_lines(duplicate_df, *columns)
        )

    def weekly_report(self) -> DataFrame:
        """Build the weekly sales report without computing the line fact."""
        return marts.agg_weekly_product_sales(
            self.lines(*marts.WEEKLY_KEY, "product_name")
        )

    def _single_and_shared(self) -> tuple[DataFrame, DataFrame]:
        """Split orders by id uniqueness. Cached, as the two facts read duplicates five times."""
        with self._counting:
            self._parts = self._parts or self.repeats.split(
                self["stg_orders"], set_aside=True
            )
        return self._parts
