SELECT *,
    order_id IS NULL OR customer_id IS NULL AS null_id,
    order_date IS NULL AS bad_date,
    order_total IS NULL OR order_total < 0 AS bad_total,
    len(lines) = 0 AS no_lines,
    len([l FOR l IN lines IF l.product_id IS NULL OR l.product_name IS NULL OR l.quantity IS NULL
         OR l.unit_price IS NULL OR l.quantity <= 0 OR l.unit_price < 0]) > 0 AS bad_line,
    len([l FOR l IN lines IF l.product_id NOT IN ('A1', 'B1', 'C1')]) > 0 AS unknown_product,
    order_total <> coalesce(list_sum([l.quantity::DECIMAL(20, 0) * l.unit_price FOR l IN lines]), 0)
        AS total_mismatch
FROM ${typed_rows}
