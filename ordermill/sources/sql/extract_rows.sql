SELECT *, TIMESTAMPTZ '2026-06-01 00:00:00+00' AS _loaded_at FROM order_extract
