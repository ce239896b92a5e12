SELECT invoice, stock_code, description, quantity, invoice_date_text, price, customer_id, country,
       count(*) AS copies
FROM invoice_lines
GROUP BY invoice, stock_code, description, quantity, invoice_date_text, price, customer_id, country
HAVING count(*) > 1
