SELECT invoice_month, country, CAST(sum(line_revenue) AS DOUBLE) AS sales_revenue,
       count(DISTINCT invoice) AS sales_orders, count(DISTINCT customer_id) AS active_customers
FROM sales GROUP BY invoice_month, country
