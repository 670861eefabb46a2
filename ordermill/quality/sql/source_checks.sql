SELECT * FROM ${quality_report} WHERE relation = 'orders_raw'
