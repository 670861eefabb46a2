SELECT DISTINCT ON (id) COLUMNS('^(customer_|order_|_loaded_at)') FROM ${merge_steps}
WHERE NOT is_feed OR _loaded_at <= TIMESTAMPTZ '2026-06-09 12:00:00+00'
ORDER BY is_feed DESC, _loaded_at DESC
