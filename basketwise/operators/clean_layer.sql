-- Clean layer, valid sales and return lines over the raw invoice_lines table,
-- written as CTE definitions; each query file is a SELECT over them.
parsed AS (
    SELECT *,
        regexp_extract(invoice_date_text,
            '^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2}) (\d{1,2}):(\d{2})$',
            ['mo', 'd', 'y', 'h', 'mi']) AS p
    FROM invoice_lines
),
stamped AS (
    SELECT *,
        CASE WHEN p.mo <> '' AND TRY_CAST(p.h AS INTEGER) < 24 AND TRY_CAST(p.mi AS INTEGER) < 60
        THEN try(make_timestamp(
            CASE WHEN length(p.y) = 4 THEN TRY_CAST(p.y AS INTEGER)
                 WHEN TRY_CAST(p.y AS INTEGER) >= 70 THEN 1900 + TRY_CAST(p.y AS INTEGER)
                 ELSE 2000 + TRY_CAST(p.y AS INTEGER) END,
            TRY_CAST(p.mo AS INTEGER), TRY_CAST(p.d AS INTEGER),
            TRY_CAST(p.h AS INTEGER), TRY_CAST(p.mi AS INTEGER), 0))
        END AS ts
    FROM parsed
),
clean AS (
    SELECT
        invoice,
        stock_code,
        NULLIF(trim(description, ' '), '') AS description,
        quantity,
        invoice_date_text,
        ts AS invoice_datetime,
        CAST(ts AS DATE) AS invoice_date,
        CAST(date_trunc('month', ts) AS DATE) AS invoice_month,
        price,
        NULLIF(trim(customer_id, ' '), '') AS customer_id,
        country,
        CAST(quantity * price AS DECIMAL(23, 4)) AS line_revenue,
        CASE WHEN left(invoice, 1) IN ('C', 'c') THEN 1 ELSE 0 END AS is_cancelled_invoice,
        CASE WHEN quantity < 0 THEN 1 ELSE 0 END AS is_negative_quantity,
        CASE WHEN price <= 0 THEN 1 ELSE 0 END AS is_zero_or_negative_price,
        CASE WHEN NULLIF(trim(customer_id, ' '), '') IS NULL THEN 1 ELSE 0 END AS is_missing_customer,
        CASE WHEN invoice IS NOT NULL AND left(invoice, 1) NOT IN ('C', 'c')
                  AND quantity > 0 AND price > 0
                  AND NULLIF(trim(customer_id, ' '), '') IS NOT NULL
             THEN 1 ELSE 0 END AS is_valid_sales_row
    FROM stamped
),
sales AS (
    SELECT invoice, stock_code, description, quantity, invoice_date, invoice_month,
           price, customer_id, country, line_revenue
    FROM clean WHERE is_valid_sales_row = 1
),
returns AS (
    SELECT invoice, stock_code, description, quantity, invoice_date, invoice_month,
           price, customer_id, country, line_revenue
    FROM clean WHERE quantity < 0 OR is_cancelled_invoice = 1
)
