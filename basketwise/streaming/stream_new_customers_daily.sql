SELECT first_day AS invoice_date, count(*) AS new_customers
FROM (SELECT customer_id, min(invoice_date) AS first_day FROM sales
      WHERE invoice_date IS NOT NULL GROUP BY customer_id)
GROUP BY first_day
