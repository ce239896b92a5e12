SELECT count(DISTINCT customer_id) AS unique_customers, count(DISTINCT invoice) AS unique_invoices,
       count(DISTINCT stock_code) AS unique_products, count(DISTINCT country) AS unique_countries
FROM sales
