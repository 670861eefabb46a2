SELECT calendar_date, date_trunc('week', calendar_date)::DATE AS week_start,
    isoyear(calendar_date) AS iso_year, week(calendar_date) AS iso_week,
    count(order_id) AS order_count, ifnull(sum(order_total), 0) AS header_revenue
FROM (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS calendar_date
      FROM ${stg_orders})
LEFT JOIN ${stg_orders} ON order_date = calendar_date AND order_id IS NOT NULL
GROUP BY calendar_date
