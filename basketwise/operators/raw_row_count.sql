SELECT count(*) AS total_raw_rows FROM invoice_lines
