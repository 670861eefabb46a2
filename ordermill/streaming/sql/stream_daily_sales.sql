SELECT order_date, product_id, sum(quantity::DECIMAL(20, 0) * unit_price) AS total_revenue,
    sum(quantity)::BIGINT AS total_quantity, count(*) AS line_count
FROM (SELECT order_date, unnest(lines, recursive := true) FROM ${typed_rows on distinct_records})
GROUP BY ALL
