SELECT * FROM ${extract_rows} UNION ALL BY NAME SELECT * FROM ${feed_rows}
