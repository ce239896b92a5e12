WITH items AS (SELECT DISTINCT invoice, stock_code, description FROM sales),
pairs AS (
    SELECT a.stock_code AS product_1_code, a.description AS product_1_description,
           b.stock_code AS product_2_code, b.description AS product_2_description,
           count(DISTINCT a.invoice) AS times_bought_together
    FROM items a JOIN items b ON a.invoice = b.invoice AND a.stock_code < b.stock_code
    GROUP BY 1, 2, 3, 4
)
SELECT * FROM pairs
