-- Every metric for every value of every dimension, and in total.
WITH wide AS (
    SELECT dimension, dimension_value, sum(line_total) AS total_revenue, sum(quantity) AS total_quantity,
        count(*) AS line_count, count(DISTINCT order_id) AS order_count,
        count(DISTINCT customer_id) AS customer_count
    FROM (SELECT *, unnest(['product_id', 'product_name', 'week_start', 'order_date']) AS dimension,
              unnest([product_id, product_name, week_start::TEXT, order_date::TEXT]) AS dimension_value
          FROM ${fct_order_item})
    GROUP BY ALL
    UNION ALL
    SELECT dimension, dimension_value, sum(line_total), sum(quantity), count(*) FILTER (grain = 'line'),
        count(order_id), count(*) FILTER (grain = 'customer')
    FROM (SELECT *, unnest(['customer_name', 'has_valid_contact']) AS dimension,
              unnest([customer_name, has_valid_contact::TEXT]) AS dimension_value
          FROM ${rows_with_customer})
    GROUP BY ALL
    UNION ALL
    SELECT NULL, NULL, * FROM ${semantic_layer_totals}
)
FROM (SELECT dimension, dimension_value, COLUMNS('total|count')::DECIMAL(38, 2) FROM wide)
UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS('total|count')))
