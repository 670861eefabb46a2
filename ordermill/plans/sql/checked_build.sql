WITH RECURSIVE reads (relation, input) AS (
    VALUES ('stg_orders', 'orders_raw'), ('stg_customers', 'orders_raw'),
        ('stg_order_items', 'stg_orders'), ('dim_customer', 'stg_customers'),
        ('fct_order_item', 'stg_order_items'), ('fct_order_item', 'stg_orders'),
        ('fct_order', 'stg_orders'), ('fct_order', 'fct_order_item'),
        ('agg_weekly_product_sales', 'fct_order_item')
), results AS (
    SELECT relation, row_count, count(*) FILTER (status = 'error') AS error_checks,
        count(*) FILTER (status = 'warn') AS warn_checks
    FROM ${quality_report on last_snapshot_rows}
    JOIN ${build_models on last_snapshot_rows} USING (relation)
    GROUP BY ALL
), skipped (relation) AS (
    SELECT relation FROM reads WHERE input IN (SELECT relation FROM results WHERE error_checks > 0)
    UNION
    SELECT reads.relation FROM reads JOIN skipped ON reads.input = skipped.relation
)
SELECT relation,
    CASE WHEN error_checks > 0 THEN 'failed' WHEN warn_checks > 0 THEN 'warned' ELSE 'passed' END AS status,
    row_count, error_checks, warn_checks
FROM results ANTI JOIN skipped USING (relation)
UNION ALL
SELECT relation, 'skipped', NULL, NULL, NULL FROM skipped
