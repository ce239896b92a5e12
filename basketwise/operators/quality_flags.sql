SELECT invoice, quantity, price, customer_id,
       CASE WHEN left(invoice, 1) IN ('C', 'c') THEN 1 ELSE 0 END AS is_cancelled_invoice,
       CASE WHEN quantity < 0 THEN 1 ELSE 0 END AS is_negative_quantity,
       CASE WHEN price <= 0 THEN 1 ELSE 0 END AS is_zero_or_negative_price,
       CASE WHEN NULLIF(trim(customer_id, ' '), '') IS NULL THEN 1 ELSE 0 END AS is_missing_customer
FROM invoice_lines
