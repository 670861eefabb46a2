WITH raw AS (FROM ${orders_raw}), orders AS (FROM ${stg_orders}), items AS (FROM ${stg_order_items}),
customers AS (FROM ${dim_customer}), fact AS (FROM ${fct_order}), lines AS (FROM ${fct_order_item}),
weekly AS (FROM ${agg_weekly_product_sales}),
checks (relation, check_type, column_name, failures) AS (
    SELECT relation, 'not_null', column_name, failures FROM ${null_counts}
    UNION ALL VALUES
    ('orders_raw', 'unique', 'order_id',
        (SELECT count(order_id) FROM (SELECT order_id FROM raw GROUP BY 1 HAVING count(*) > 1))),
    ('stg_orders', 'unique', 'order_id', (SELECT count(*) FROM ${check_unique})),
    ('stg_orders', 'accepted_range', 'order_total', (SELECT count(*) FROM orders WHERE order_total < 0)),
    ('stg_orders', 'relationships', 'customer_id',
        (SELECT count(customer_id) FROM orders ANTI JOIN customers USING (customer_id))),
    ('stg_order_items', 'unique_combination', 'order_id,line_number',
        (SELECT count(*) FROM ${check_unique_combination})),
    ('stg_order_items', 'accepted_values', 'product_id', (SELECT count(*) FROM ${check_accepted_values})),
    ('stg_order_items', 'accepted_range', 'quantity', (SELECT count(*) FROM items WHERE quantity <= 0)),
    ('stg_order_items', 'accepted_range', 'unit_price', (SELECT count(*) FROM items WHERE unit_price < 0)),
    ('stg_order_items', 'relationships', 'order_id',
        (SELECT count(order_id) FROM items ANTI JOIN orders USING (order_id))),
    ('stg_customers', 'unique', 'customer_id', 0),
    ('stg_customers', 'accepted_values', 'is_valid_phone', 0),
    ('stg_customers', 'accepted_values', 'is_valid_email', 0),
    ('dim_customer', 'unique', 'customer_id', 0),
    ('dim_customer', 'accepted_values', 'is_valid_phone', 0),
    ('dim_customer', 'accepted_values', 'is_valid_email', 0),
    ('dim_customer', 'accepted_values', 'has_valid_contact', 0),
    ('fct_order', 'unique', 'order_id',
        (SELECT count(order_id) FROM (SELECT order_id FROM fact GROUP BY 1 HAVING count(*) > 1))),
    ('fct_order', 'accepted_values', 'has_total_mismatch',
        (SELECT count(DISTINCT has_total_mismatch) FROM fact WHERE has_total_mismatch)),
    ('fct_order', 'accepted_range', 'order_total', (SELECT count(*) FROM fact WHERE order_total < 0)),
    ('fct_order', 'accepted_range', 'computed_total', (SELECT count(*) FROM fact WHERE computed_total < 0)),
    ('fct_order', 'accepted_range', 'line_item_count', 0),
    ('fct_order', 'accepted_range', 'total_quantity', (SELECT count(*) FROM fact WHERE total_quantity < 0)),
    ('fct_order', 'relationships', 'customer_id',
        (SELECT count(customer_id) FROM fact ANTI JOIN customers USING (customer_id))),
    ('fct_order', 'order_has_lines', '', (SELECT count(*) FROM ${check_order_has_lines})),
    ('fct_order', 'totals_reconcile', '', (SELECT count(*) FROM ${check_totals_reconcile})),
    ('fct_order_item', 'unique', 'order_item_id',
        (SELECT count(*) FROM (SELECT 1 FROM lines GROUP BY order_item_id HAVING count(*) > 1))),
    ('fct_order_item', 'unique_combination', 'order_id,line_number',
        (SELECT count(*) FROM (SELECT 1 FROM lines GROUP BY order_id, line_number HAVING count(*) > 1))),
    ('fct_order_item', 'accepted_values', 'product_id',
        (SELECT count(DISTINCT product_id) FROM lines WHERE product_id NOT IN ('A1', 'B1', 'C1'))),
    ('fct_order_item', 'accepted_range', 'quantity', (SELECT count(*) FROM lines WHERE quantity <= 0)),
    ('fct_order_item', 'accepted_range', 'unit_price', (SELECT count(*) FROM lines WHERE unit_price < 0)),
    ('fct_order_item', 'accepted_range', 'line_total', (SELECT count(*) FROM lines WHERE line_total < 0)),
    ('fct_order_item', 'relationships', 'order_id',
        (SELECT count(order_id) FROM lines ANTI JOIN fact USING (order_id))),
    ('fct_order_item', 'relationships', 'customer_id',
        (SELECT count(customer_id) FROM lines ANTI JOIN customers USING (customer_id))),
    ('agg_weekly_product_sales', 'unique_combination', 'week_start,product_id', 0),
    ('agg_weekly_product_sales', 'accepted_values', 'is_top_seller', 0),
    ('agg_weekly_product_sales', 'accepted_range', 'total_revenue',
        (SELECT count(*) FROM weekly WHERE total_revenue < 0)),
    ('agg_weekly_product_sales', 'accepted_range', 'total_quantity',
        (SELECT count(*) FROM weekly WHERE total_quantity <= 0)),
    ('agg_weekly_product_sales', 'accepted_range', 'revenue_rank', 0),
    ('agg_weekly_product_sales', 'relationships', 'product_id',
        (SELECT count(product_id) FROM weekly ANTI JOIN lines USING (product_id))),
    ('agg_weekly_product_sales', 'week_has_top_seller', '',
        (SELECT count(*) FROM ${check_week_has_top_seller} WHERE is_violation))
)
SELECT relation, check_type, column_name,
    CASE WHEN check_type = 'accepted_values' AND column_name IN ('product_id', 'has_total_mismatch')
         THEN 'warn' ELSE 'error' END AS severity,
    failures::BIGINT AS failures,
    CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM checks
