WITH items AS (SELECT DISTINCT invoice, stock_code, description FROM sales)
SELECT * FROM items
