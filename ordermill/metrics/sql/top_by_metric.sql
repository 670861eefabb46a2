SELECT * FROM (
    SELECT 'total_revenue' AS metric, product_name, sum(line_total) AS metric_value
    FROM ${fct_order_item} GROUP BY ALL
    UNION ALL
    SELECT 'total_quantity', product_name, sum(quantity)::DECIMAL(38, 2)
    FROM ${fct_order_item} GROUP BY ALL
)
WHERE metric_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY metric ORDER BY metric_value DESC, product_name NULLS LAST) = 1
