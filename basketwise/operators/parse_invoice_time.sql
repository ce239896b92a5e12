SELECT invoice_date_text, invoice_datetime, invoice_date, invoice_month FROM clean
