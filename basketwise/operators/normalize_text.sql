SELECT invoice, stock_code, NULLIF(trim(description, ' '), '') AS description, quantity,
       invoice_date_text, price, NULLIF(trim(customer_id, ' '), '') AS customer_id, country
FROM invoice_lines
