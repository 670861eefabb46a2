SELECT CASE grouping(sales_year, sales_month, product_id)
        WHEN 7 THEN 'total' WHEN 3 THEN 'year' WHEN 1 THEN 'month' ELSE 'product' END AS level,
    sales_year, sales_month, product_id, sum(line_total) AS total_revenue,
    sum(quantity)::BIGINT AS total_quantity, count(*) AS line_count,
    count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count
FROM (SELECT *, year(order_date) AS sales_year, month(order_date) AS sales_month FROM ${fct_order_item})
GROUP BY ROLLUP (sales_year, sales_month, product_id)
