WITH b AS (
    SELECT invoice, invoice_month, count(*) AS lines, count(DISTINCT stock_code) AS products,
           sum(line_revenue) AS value
    FROM sales GROUP BY invoice, invoice_month
)
SELECT invoice_month, count(*) AS baskets, avg(lines) AS avg_lines, avg(products) AS avg_distinct_products,
       CAST(sum(value) AS DOUBLE) / count(*) AS avg_basket_value, CAST(max(lines) AS BIGINT) AS max_lines
FROM b GROUP BY invoice_month
