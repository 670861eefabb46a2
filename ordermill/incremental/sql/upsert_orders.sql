SELECT * FROM ${stg_orders on merged_rows}
