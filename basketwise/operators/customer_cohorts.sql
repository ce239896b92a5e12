SELECT customer_id, min(invoice_month) AS cohort_month FROM sales GROUP BY customer_id
