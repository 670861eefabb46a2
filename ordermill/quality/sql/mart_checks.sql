SELECT * FROM ${quality_report} WHERE relation[:3] IN ('dim', 'fct', 'agg') AND column_name != ''
