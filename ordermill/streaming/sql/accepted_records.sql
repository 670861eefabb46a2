SELECT * FROM ${parsed_rows on landed_rows} WHERE width = 8 AND items_kind != 'malformed'
