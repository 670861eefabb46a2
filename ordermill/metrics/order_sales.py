"""The metric model for the order marts, including business synonyms."""

from ordermill.metrics.model import Attribute, Entity, Metric, MetricModel, Relationship

ORDER_SALES = MetricModel(
    entities=(
        Entity(
            "customers", "dim_customer", "customer_id", synonyms=("clients", "buyers")
        ),
        Entity(
            "orders", "fct_order", "order_id", key_repeats=True, synonyms=("purchases",)
        ),
        Entity(
            "items",
            "fct_order_item",
            "order_item_id",
            synonyms=("order lines", "line items"),
        ),
    ),
    relationships=(
        Relationship("is_part_of", child="items", parent="orders"),
        Relationship("is_placed_by", child="orders", parent="customers"),
    ),
    facts=(
        Attribute("quantity", "items"),
        Attribute("unit_price", "items"),
        Attribute("line_total", "items"),
        Attribute("order_total", "orders"),
    ),
    dimensions=(
        Attribute(
            "product_id",
            "items",
            label="product_name",
            synonyms=("product", "sku"),
            description="The product, whatever it was called at the time.",
        ),
        Attribute(
            "product_name",
            "items",
            synonyms=("product name",),
            description="The name on the line. Products can share one, and change theirs.",
        ),
        Attribute(
            "week_start",
            "items",
            synonyms=("week", "week beginning", "week commencing"),
            description="The week of the order, by its Monday.",
        ),
        Attribute(
            "order_date",
            "items",
            synonyms=("date", "order day"),
            description="The day of the order. An order without lines counts on no day.",
        ),
        Attribute(
            "customer_name",
            "customers",
            synonyms=("client name",),
            description="The customer's latest name. Different customers can have the same.",
        ),
        Attribute(
            "has_valid_contact",
            "customers",
            synonyms=("reachable", "contactable"),
            description="Whether the customer has a usable phone or email.",
        ),
    ),
    groupings=(
        Attribute(
            "month_start", "items", "trunc(order_date, 'month')", synonyms=("month",)
        ),
        Attribute(
            "quarter_start",
            "items",
            "trunc(order_date, 'quarter')",
            synonyms=("quarter",),
        ),
        Attribute(
            "year_start", "items", "trunc(order_date, 'year')", synonyms=("year",)
        ),
        Attribute(
            "customer_id", "customers", label="customer_name", synonyms=("customer",)
        ),
    ),
    metrics=(
        Metric(
            "total_revenue",
            "items",
            "sum",
            "line_total",
            synonyms=("revenue", "sales", "turnover", "money"),
            description="What the lines are worth. This is what decides a week's top seller.",
        ),
        Metric(
            "total_quantity",
            "items",
            "sum",
            "quantity",
            synonyms=("units", "volume", "quantity sold"),
            description="How many pieces were ordered. Its leader is often not that of revenue.",
        ),
        Metric(
            "line_count",
            "items",
            "rows",
            synonyms=("lines", "order lines"),
            description="How many lines were ordered, whatever their quantities.",
        ),
        Metric(
            "order_count",
            "orders",
            "keys",
            synonyms=("orders", "number of orders"),
            description="How many orders there are. Within a group of lines, each counts once.",
        ),
        Metric(
            "customer_count",
            "customers",
            "keys",
            synonyms=("customers", "number of customers"),
            description="How many customers there are. Within a group of lines, each counts once.",
        ),
    ),
)
