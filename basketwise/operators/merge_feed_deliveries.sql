SELECT f.file_name, f.delivery_id, f.line_no, f.invoice, f.stock_code, f.description, f.quantity,
       f.invoice_date_text, f.price, f.customer_id, f.country
FROM invoice_feed f
JOIN (
    SELECT file_name, arg_max(delivery_id, (delivered_at, delivery_id)) AS delivery_id
    FROM (SELECT DISTINCT file_name, delivery_id, delivered_at FROM invoice_feed)
    GROUP BY file_name
) w ON f.delivery_id = w.delivery_id
