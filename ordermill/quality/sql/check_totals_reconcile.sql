SELECT * FROM (
    SELECT
        (SELECT ifnull(sum(line_item_count), 0)::BIGINT FROM ${fct_order}) AS lines_claimed,
        (SELECT count(*) FROM ${fct_order_item}) AS lines_actual,
        (SELECT ifnull(sum(total_quantity), 0)::BIGINT FROM ${fct_order}) AS quantity_claimed,
        (SELECT sum(quantity)::BIGINT FROM ${fct_order_item}) AS quantity_actual,
        (SELECT ifnull(sum(computed_total), 0) FROM ${fct_order}) AS revenue_claimed,
        (SELECT sum(line_total) FROM ${fct_order_item}) AS revenue_actual
)
WHERE NOT (lines_claimed = lines_actual AND quantity_claimed = quantity_actual
           AND revenue_claimed = revenue_actual)
