WITH requests AS (
    SELECT request_id, top_n,
        lower(trim(metric_term, ' ')) AS m, ifnull(lower(trim(dimension_term, ' ')), '') AS d,
        CASE WHEN m IN ('total_revenue', 'revenue', 'sales', 'turnover', 'money') THEN 'total_revenue'
             WHEN m IN ('total_quantity', 'units', 'volume', 'quantity sold') THEN 'total_quantity'
             WHEN m IN ('line_count', 'lines', 'order lines') THEN 'line_count'
             WHEN m IN ('order_count', 'orders', 'number of orders') THEN 'order_count'
             WHEN m IN ('customer_count', 'customers', 'number of customers') THEN 'customer_count'
        END AS metric,
        CASE WHEN d IN ('product_id', 'product', 'sku') THEN 'product_id'
             WHEN d IN ('product_name', 'product name') THEN 'product_name'
             WHEN d IN ('week_start', 'week', 'week beginning', 'week commencing') THEN 'week_start'
             WHEN d IN ('order_date', 'date', 'order day') THEN 'order_date'
             WHEN d IN ('customer_name', 'client name') THEN 'customer_name'
             WHEN d IN ('has_valid_contact', 'reachable', 'contactable') THEN 'has_valid_contact'
        END AS dimension,
        metric IS NULL OR dimension IS NULL AND d != '' OR ifnull(top_n < 1, false) AS is_rejected
    FROM metric_requests
)
SELECT request_id, 'answered' AS status, v.metric, v.dimension, dimension_value, metric_value
FROM requests r JOIN ${metric_values} v ON r.metric = v.metric AND r.dimension IS NOT DISTINCT FROM v.dimension
WHERE NOT is_rejected
QUALIFY top_n IS NULL OR top_n >= row_number() OVER (
    PARTITION BY request_id ORDER BY metric_value DESC NULLS LAST, dimension_value NULLS LAST)
UNION ALL
SELECT request_id, 'rejected', NULL, NULL, NULL, NULL FROM requests WHERE is_rejected
