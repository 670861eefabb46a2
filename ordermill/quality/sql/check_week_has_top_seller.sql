SELECT week_start, count(*) AS product_count, count(*) FILTER (is_top_seller) AS top_seller_count,
    NOT bool_or(is_top_seller) AS is_violation
FROM ${agg_weekly_product_sales}
GROUP BY ALL
