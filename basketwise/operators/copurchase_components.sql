WITH RECURSIVE
b AS (SELECT DISTINCT invoice, stock_code FROM sales WHERE stock_code IS NOT NULL),
links AS (
    SELECT x.stock_code AS src, y.stock_code AS dst
    FROM b x JOIN b y ON x.invoice = y.invoice AND x.stock_code <> y.stock_code
    GROUP BY 1, 2 HAVING count(*) >= 20
),
reach(node, other) AS (
    SELECT src, dst FROM links
    UNION
    SELECT r.node, l.dst FROM reach r JOIN links l ON r.other = l.src
)
SELECT node AS stock_code, min(other) AS component_id, count(DISTINCT other) AS component_size
FROM reach GROUP BY node
