SELECT country, CAST(round(sum(line_revenue), 2) AS DOUBLE) AS total_revenue,
       count(DISTINCT invoice) AS total_orders
FROM sales GROUP BY country ORDER BY total_revenue DESC
