SELECT * FROM (
    SELECT 1::BIGINT AS question_number, week_start AS period_start, product_id AS group_value,
        sum(line_total) AS metric_value
    FROM ${fct_order_item} GROUP BY ALL
    UNION ALL
    SELECT 2, date_trunc('month', order_date)::DATE, product_id, sum(quantity)::DECIMAL(38, 2)
    FROM ${fct_order_item} WHERE year(order_date) = 2025 GROUP BY ALL
    UNION ALL
    SELECT 3, date_trunc('year', order_date)::DATE, customer_id, sum(line_total)
    FROM ${fct_order_item} WHERE customer_id IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 4, date_trunc('month', order_date)::DATE, has_valid_contact::TEXT, count(DISTINCT order_id)
    FROM ${fct_order_item} LEFT JOIN ${dim_customer} USING (customer_id)
    WHERE year(order_date) >= 2024 GROUP BY ALL
)
QUALIFY question_number = 4 OR [1, 3, 10][question_number] >=
    rank() OVER (PARTITION BY question_number, period_start ORDER BY metric_value DESC NULLS LAST)
