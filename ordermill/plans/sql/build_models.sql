SELECT 'orders_raw' AS relation, 'raw' AS layer, 'table' AS kind, count(*) AS row_count FROM ${orders_raw}
UNION ALL SELECT 'stg_orders', 'staging', 'view', count(*) FROM ${stg_orders}
UNION ALL SELECT 'stg_order_items', 'staging', 'view', count(*) FROM ${stg_order_items}
UNION ALL SELECT 'stg_customers', 'staging', 'view', count(*) FROM ${stg_customers}
UNION ALL SELECT 'dim_customer', 'marts', 'table', count(*) FROM ${dim_customer}
UNION ALL SELECT 'fct_order_item', 'marts', 'table', count(*) FROM ${fct_order_item}
UNION ALL SELECT 'fct_order', 'marts', 'table', count(*) FROM ${fct_order}
UNION ALL SELECT 'agg_weekly_product_sales', 'marts', 'view', count(*) FROM ${agg_weekly_product_sales}
