SELECT count(*) AS total_rows,
       CAST(coalesce(sum(is_valid_sales_row), 0) AS BIGINT) AS valid_sales_rows,
       CAST(coalesce(sum(is_missing_customer), 0) AS BIGINT) AS missing_customer_rows,
       CAST(coalesce(sum(is_cancelled_invoice), 0) AS BIGINT) AS cancelled_invoice_rows,
       CAST(coalesce(sum(is_negative_quantity), 0) AS BIGINT) AS negative_quantity_rows,
       CAST(coalesce(sum(is_zero_or_negative_price), 0) AS BIGINT) AS zero_or_negative_price_rows
FROM clean
