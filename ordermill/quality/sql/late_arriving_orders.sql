SELECT _loaded_at,
    (date_trunc('week', _loaded_at AT TIME ZONE 'UTC')::DATE - date_trunc('week', order_date)::DATE) // 7
        AS weeks_late,
    count(*) AS row_count, count(DISTINCT order_id) AS order_count, sum(order_total) AS header_total
FROM ${stg_orders on feed_rows}
GROUP BY ALL
