SELECT order_date, count(*) AS line_count FROM ${fct_order_item} GROUP BY ALL
