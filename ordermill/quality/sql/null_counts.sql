WITH counts AS (
    SELECT 'orders_raw' AS relation, count(*) - count(COLUMNS(* EXCLUDE (order_total, items_kind, item_count))),
        count(*) FILTER (items_kind IN ('absent', 'malformed')) AS order_items
    FROM ${orders_raw}
    UNION ALL BY NAME
    SELECT 'stg_orders' AS relation, count(*) - count(COLUMNS('^(order_|customer_id|_)')),
        count(*) FILTER (items_kind IN ('absent', 'malformed')) AS order_items
    FROM ${typed_rows}
    UNION ALL BY NAME
    SELECT 'stg_order_items' AS relation, count(*) - count(COLUMNS(*)) FROM ${stg_order_items}
    UNION ALL BY NAME
    SELECT 'stg_customers' AS relation, count(*) - count(COLUMNS(*)) FROM ${stg_customers}
    UNION ALL BY NAME
    SELECT 'dim_customer' AS relation, count(*) - count(COLUMNS(*)) FROM ${dim_customer}
    UNION ALL BY NAME
    SELECT 'fct_order_item' AS relation, count(*) - count(COLUMNS(*)) FROM ${fct_order_item}
    UNION ALL BY NAME
    SELECT 'fct_order' AS relation,
        count(*) - count(COLUMNS(* EXCLUDE (computed_total, line_item_count, total_quantity)))
    FROM ${fct_order}
    UNION ALL BY NAME
    SELECT 'agg_weekly_product_sales' AS relation, count(*) - count(COLUMNS(*))
    FROM ${agg_weekly_product_sales}
)
UNPIVOT counts ON COLUMNS(* EXCLUDE (relation)) INTO NAME column_name VALUE failures
