WITH b AS (SELECT DISTINCT invoice, stock_code FROM sales WHERE stock_code IS NOT NULL),
total AS (SELECT count(DISTINCT invoice) AS total_invoices FROM b),
per AS (SELECT stock_code, count(*) AS n FROM b GROUP BY stock_code),
together AS (
    SELECT x.stock_code AS antecedent_code, y.stock_code AS consequent_code, count(*) AS together_invoices
    FROM b x JOIN b y ON x.invoice = y.invoice AND x.stock_code <> y.stock_code
    GROUP BY 1, 2 HAVING count(*) >= 10
)
SELECT t.antecedent_code, t.consequent_code, t.together_invoices,
       pa.n AS antecedent_invoices, pc.n AS consequent_invoices, total.total_invoices,
       CAST(t.together_invoices AS DOUBLE) / total.total_invoices AS support,
       CAST(t.together_invoices AS DOUBLE) / pa.n AS confidence,
       CAST(t.together_invoices AS DOUBLE) / pa.n * total.total_invoices / pc.n AS lift
FROM together t
JOIN per pa ON pa.stock_code = t.antecedent_code
JOIN per pc ON pc.stock_code = t.consequent_code
CROSS JOIN total
