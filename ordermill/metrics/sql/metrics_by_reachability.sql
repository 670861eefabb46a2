SELECT has_valid_contact, sum(line_total) AS total_revenue, sum(quantity)::BIGINT AS total_quantity,
    count(*) FILTER (grain = 'line') AS line_count, count(order_id) AS order_count,
    count(*) FILTER (grain = 'customer') AS customer_count
FROM ${rows_with_customer}
GROUP BY ALL
