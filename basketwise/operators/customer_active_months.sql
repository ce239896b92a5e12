SELECT DISTINCT customer_id, invoice_month FROM sales
