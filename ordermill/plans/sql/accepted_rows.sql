-- An accepted row has an id of its own, so the id is enough to find it.
SELECT * FROM ${extract_rows} sent
WHERE order_id IS NOT NULL
    AND NOT EXISTS (FROM ${quarantine_bad_orders} bad WHERE bad.order_id = trim(sent.order_id, ' '))
