SELECT table_name, export_id, row_key, text_value, number_value FROM serving_rows
