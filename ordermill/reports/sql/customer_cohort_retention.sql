WITH active AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_date) AS months_since,
        count(DISTINCT customer_id) AS active_customers
    FROM (SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
          FROM ${stg_orders} WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)
    GROUP BY ALL
)
SELECT later.*, start.active_customers AS cohort_size, later.active_customers / cohort_size AS retention
FROM active later JOIN active start ON start.cohort_month = later.cohort_month AND start.months_since = 0
