SELECT week_start, sum(line_total) AS total_revenue FROM ${fct_order_item} GROUP BY ALL
