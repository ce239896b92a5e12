WITH d AS (
    SELECT file_name, delivery_id, delivered_at, count(*) AS lines
    FROM invoice_feed GROUP BY file_name, delivery_id, delivered_at
),
v AS (
    SELECT *, lag(delivery_id) OVER (PARTITION BY file_name ORDER BY delivered_at, delivery_id) AS previous_delivery_id
    FROM d
),
c AS (
    SELECT delivery_id, invoice, stock_code, description, quantity, invoice_date_text, price, customer_id, country,
           count(*) AS n
    FROM invoice_feed
    GROUP BY ALL
),
diff AS (
    SELECT v.delivery_id,
           sum(greatest(coalesce(cur.n, 0) - coalesce(prv.n, 0), 0)) AS added,
           sum(greatest(coalesce(prv.n, 0) - coalesce(cur.n, 0), 0)) AS removed
    FROM v
    JOIN (
        SELECT DISTINCT v2.delivery_id, k.invoice, k.stock_code, k.description, k.quantity, k.invoice_date_text,
               k.price, k.customer_id, k.country
        FROM v v2 JOIN c k ON k.delivery_id IN (v2.delivery_id, v2.previous_delivery_id)
        WHERE v2.previous_delivery_id IS NOT NULL
    ) keys ON keys.delivery_id = v.delivery_id
    LEFT JOIN c cur ON cur.delivery_id = v.delivery_id
        AND cur.invoice IS NOT DISTINCT FROM keys.invoice AND cur.stock_code IS NOT DISTINCT FROM keys.stock_code
        AND cur.description IS NOT DISTINCT FROM keys.description AND cur.quantity IS NOT DISTINCT FROM keys.quantity
        AND cur.invoice_date_text IS NOT DISTINCT FROM keys.invoice_date_text AND cur.price IS NOT DISTINCT FROM keys.price
        AND cur.customer_id IS NOT DISTINCT FROM keys.customer_id AND cur.country IS NOT DISTINCT FROM keys.country
    LEFT JOIN c prv ON prv.delivery_id = v.previous_delivery_id
        AND prv.invoice IS NOT DISTINCT FROM keys.invoice AND prv.stock_code IS NOT DISTINCT FROM keys.stock_code
        AND prv.description IS NOT DISTINCT FROM keys.description AND prv.quantity IS NOT DISTINCT FROM keys.quantity
        AND prv.invoice_date_text IS NOT DISTINCT FROM keys.invoice_date_text AND prv.price IS NOT DISTINCT FROM keys.price
        AND prv.customer_id IS NOT DISTINCT FROM keys.customer_id AND prv.country IS NOT DISTINCT FROM keys.country
    GROUP BY v.delivery_id
)
SELECT v.file_name, v.delivery_id, v.previous_delivery_id, v.lines,
       CAST(coalesce(diff.added, 0) AS BIGINT) AS lines_added, CAST(coalesce(diff.removed, 0) AS BIGINT) AS lines_removed
FROM v LEFT JOIN diff USING (delivery_id)
WHERE v.previous_delivery_id IS NOT NULL
