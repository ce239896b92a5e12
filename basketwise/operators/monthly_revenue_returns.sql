WITH 
monthly AS (
    SELECT invoice_month,
           coalesce(sum(CASE WHEN is_valid_sales_row = 1 THEN line_revenue END), 0) AS sales_revenue,
           count(DISTINCT CASE WHEN is_valid_sales_row = 1 THEN invoice END) AS sales_orders,
           abs(coalesce(sum(CASE WHEN quantity < 0 OR is_cancelled_invoice = 1 THEN line_revenue END), 0)) AS returned_value,
           count(DISTINCT CASE WHEN quantity < 0 OR is_cancelled_invoice = 1 THEN invoice END) AS return_orders
    FROM clean GROUP BY invoice_month
)
SELECT invoice_month, strftime(invoice_month, '%Y-%m') AS invoice_month_label,
       CAST(sales_revenue AS DOUBLE) AS sales_revenue, sales_orders,
       CAST(returned_value AS DOUBLE) AS returned_value, return_orders
FROM monthly
