SELECT item_key, json_type, count(*) AS occurrences,
    ifnull(item_key IN ('product_id', 'product_name', 'quantity', 'price'), false) AS is_expected
FROM ${item_entries}
GROUP BY ALL
