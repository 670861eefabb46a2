WITH lines AS (
    FROM ${fct_order_item} WHERE product_id IS NOT NULL AND order_date IS NOT NULL AND unit_price IS NOT NULL
), days AS (
    SELECT product_id, order_date, unit_price FROM lines GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY product_id, order_date ORDER BY count(*) DESC, unit_price DESC) = 1
), changes AS (
    FROM days QUALIFY unit_price IS DISTINCT FROM lag(unit_price) OVER (PARTITION BY product_id ORDER BY order_date)
), periods AS (
    SELECT product_id, order_date AS valid_from,
        lead(order_date) OVER (PARTITION BY product_id ORDER BY order_date) AS valid_to, unit_price
    FROM changes
)
SELECT periods.*, count(*) AS line_count
FROM lines ASOF JOIN periods ON lines.product_id = periods.product_id AND order_date >= valid_from
GROUP BY ALL
