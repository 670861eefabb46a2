WITH sales AS (
    FROM ${agg_weekly_product_sales} WHERE week_start IS NOT NULL AND product_id IS NOT NULL
), spine AS (
    SELECT unnest(generate_series(first, last, INTERVAL 7 DAY))::DATE AS week_start, product_id
    FROM (SELECT DISTINCT product_id, min(week_start) OVER () AS first, max(week_start) OVER () AS last
          FROM sales)
)
SELECT week_start, product_id, sales.product_id IS NOT NULL AS has_sales,
    ifnull(total_revenue, 0) AS total_revenue, ifnull(total_quantity, 0) AS total_quantity,
    ifnull(line_item_count, 0) AS line_item_count, ifnull(order_count, 0) AS order_count,
    ifnull(is_top_seller, false) AS is_top_seller
FROM spine LEFT JOIN sales USING (week_start, product_id)
