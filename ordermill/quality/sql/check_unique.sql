SELECT order_id, count(*) AS n_records, count(DISTINCT _source_row_hash) AS n_versions
FROM ${stg_orders}
GROUP BY ALL
HAVING count(order_id) > 1
