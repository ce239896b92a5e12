SELECT invoice, stock_code, quantity, price, line_revenue FROM clean
