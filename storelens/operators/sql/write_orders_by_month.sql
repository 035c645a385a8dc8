-- write_orders_by_month: all orders with the UTC month they are stored under.
SELECT *, CAST(date_trunc('month', CAST(timezone('UTC', "timestamp") AS DATE)) AS DATE) AS order_month FROM shop_orders
