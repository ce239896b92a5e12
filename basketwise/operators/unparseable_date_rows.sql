SELECT invoice, stock_code, description, quantity, invoice_date_text, price, customer_id, country,
       CASE WHEN p.mo <> '' THEN 'out_of_range' ELSE 'format' END AS reason
FROM stamped
WHERE invoice_date_text IS NOT NULL AND ts IS NULL
