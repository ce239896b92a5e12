WITH per AS (
    SELECT stock_code, description, count(*) AS lines,
           min(invoice_date) AS first_seen_date, max(invoice_date) AS last_seen_date
    FROM clean
    WHERE stock_code IS NOT NULL AND description IS NOT NULL
    GROUP BY stock_code, description
)
SELECT * FROM per
WHERE stock_code IN (SELECT stock_code FROM per GROUP BY stock_code HAVING count(*) >= 2)
