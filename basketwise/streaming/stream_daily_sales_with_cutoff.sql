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
),
d AS (
    SELECT file_name, delivery_id, delivered_at, max(ts) AS max_event
    FROM feed_clean GROUP BY file_name, delivery_id, delivered_at
),
used AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY delivered_at, delivery_id) AS rn FROM d
    ) WHERE rn = 1
),
marks AS (
    SELECT delivery_id,
           max(max_event) OVER (ORDER BY delivered_at, delivery_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM used
),
lines AS (
    SELECT f.*, CAST(f.ts AS DATE) AS invoice_date,
           (m.mark IS NOT NULL AND f.ts < m.mark - INTERVAL 3 DAY) AS late
    FROM feed_clean f JOIN marks m USING (delivery_id)
    WHERE f.valid = 1 AND f.ts IS NOT NULL
)
SELECT invoice_date,
       CAST(coalesce(sum(rev) FILTER (WHERE NOT late), 0) AS DOUBLE) AS sales_revenue,
       count(DISTINCT invoice) FILTER (WHERE NOT late) AS sales_orders,
       count(*) FILTER (WHERE late) AS late_lines
FROM lines GROUP BY invoice_date
