WITH feed_parsed AS (
    SELECT *,
        regexp_extract(invoice_date_text,
            '^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2}) (\d{1,2}):(\d{2})$',
            ['mo', 'd', 'y', 'h', 'mi']) AS p
    FROM invoice_feed
),
feed_clean AS (
    SELECT *,
        CASE WHEN p.mo <> '' AND TRY_CAST(p.h AS INTEGER) < 24 AND TRY_CAST(p.mi AS INTEGER) < 60
        THEN try(make_timestamp(
            CASE WHEN length(p.y) = 4 THEN TRY_CAST(p.y AS INTEGER)
                 WHEN TRY_CAST(p.y AS INTEGER) >= 70 THEN 1900 + TRY_CAST(p.y AS INTEGER)
                 ELSE 2000 + TRY_CAST(p.y AS INTEGER) END,
            TRY_CAST(p.mo AS INTEGER), TRY_CAST(p.d AS INTEGER),
            TRY_CAST(p.h AS INTEGER), TRY_CAST(p.mi AS INTEGER), 0))
        END AS ts,
        CASE WHEN invoice IS NOT NULL AND left(invoice, 1) NOT IN ('C', 'c') AND quantity > 0 AND price > 0
                  AND NULLIF(trim(customer_id, ' '), '') IS NOT NULL THEN 1 ELSE 0 END AS valid,
        CAST(quantity * price AS DECIMAL(23, 4)) AS rev
    FROM feed_parsed
)
SELECT delivery_id, file_name, delivered_at, count(*) AS rows,
       CAST(sum(valid) AS BIGINT) AS valid_sales_rows,
       count(*) FILTER (WHERE NULLIF(trim(customer_id, ' '), '') IS NULL) AS missing_customer_rows,
       count(*) FILTER (WHERE left(invoice, 1) IN ('C', 'c')) AS cancelled_invoice_rows,
       count(*) FILTER (WHERE quantity < 0) AS negative_quantity_rows,
       count(*) FILTER (WHERE price <= 0) AS zero_or_negative_price_rows,
       count(*) FILTER (WHERE invoice_date_text IS NOT NULL AND ts IS NULL) AS unparseable_date_rows
FROM feed_clean
GROUP BY delivery_id, file_name, delivered_at
