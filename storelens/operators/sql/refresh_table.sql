-- refresh_table: the refreshed target holds exactly the input rows.
SELECT * FROM shop_orders_core
