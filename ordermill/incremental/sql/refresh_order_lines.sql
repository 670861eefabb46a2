SELECT * FROM ${fct_order_item on merged_rows}
