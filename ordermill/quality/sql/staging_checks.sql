SELECT * FROM ${quality_report} WHERE starts_with(relation, 'stg_')
