SELECT min(invoice_date) AS first_invoice_date, max(invoice_date) AS last_invoice_date FROM clean
