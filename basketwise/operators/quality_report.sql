SELECT count(*) AS total_raw_rows,
       CAST(coalesce(sum(is_valid_sales_row), 0) AS BIGINT) AS valid_sales_rows,
       CAST(coalesce(sum(is_missing_customer), 0) AS BIGINT) AS missing_customer_rows,
       CAST(coalesce(sum(is_cancelled_invoice), 0) AS BIGINT) AS cancelled_invoice_rows,
       CAST(coalesce(sum(is_negative_quantity), 0) AS BIGINT) AS negative_quantity_rows,
       CAST(coalesce(sum(is_zero_or_negative_price), 0) AS BIGINT) AS zero_or_negative_price_rows,
       min(invoice_date) AS first_invoice_date, max(invoice_date) AS last_invoice_date,
       count(DISTINCT CASE WHEN is_valid_sales_row = 1 THEN customer_id END) AS unique_customers,
       count(DISTINCT CASE WHEN is_valid_sales_row = 1 THEN invoice END) AS unique_invoices,
       count(DISTINCT CASE WHEN is_valid_sales_row = 1 THEN stock_code END) AS unique_products,
       count(DISTINCT CASE WHEN is_valid_sales_row = 1 THEN country END) AS unique_countries
FROM clean
