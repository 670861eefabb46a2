SELECT date_trunc('week', order_date)::DATE AS week_start, count(*) AS orders,
    count(*) FILTER (has_total_mismatch) AS mismatched_orders,
    count(*) FILTER (has_total_mismatch IS NULL) AS undetermined_orders,
    ifnull(sum(gap) FILTER (gap > 0), 0) AS header_excess,
    ifnull(sum(-gap) FILTER (gap < 0), 0) AS header_shortfall
FROM (SELECT *, order_total - ifnull(computed_total, 0) AS gap FROM ${fct_order})
GROUP BY 1
