-- daily_revenue: orders, revenue, quantity and average order value per UTC day.
WITH o AS (SELECT
    CAST("order_id" AS VARCHAR) AS "order_id",
    CAST("timestamp" AS TIMESTAMPTZ) AS "order_timestamp",
    CAST("customer_email" AS VARCHAR) AS "customer_email_hash",
    CAST("revenue" AS DOUBLE) AS "revenue",
    CAST("quantity" AS BIGINT) AS "quantity",
    CAST("cost" AS DOUBLE) AS "cost",
    CAST("shipping" AS DOUBLE) AS "shipping",
    CAST("tax" AS DOUBLE) AS "tax",
    CAST("discount" AS DOUBLE) AS "discount",
    CAST("status" AS VARCHAR) AS "order_status",
    CAST("day_of_week" AS VARCHAR) AS "day_of_week",
    CAST("device" AS VARCHAR) AS "device",
    CAST("channel" AS VARCHAR) AS "channel",
    CAST("source" AS VARCHAR) AS "source",
    CAST("metro" AS VARCHAR) AS "metro",
    CAST("campaign" AS VARCHAR) AS "campaign",
    CAST("amount_refunded" AS DOUBLE) AS "amount_refunded",
    CAST("current_device" AS VARCHAR) AS "current_device",
    CAST("current_channel" AS VARCHAR) AS "current_channel",
    CAST("current_source" AS VARCHAR) AS "current_source",
    CAST("current_metro" AS VARCHAR) AS "current_metro",
    CAST("current_campaign" AS VARCHAR) AS "current_campaign",
    CAST("transaction_id" AS VARCHAR) AS "transaction_id",
    CAST("gift_card_revenue" AS DOUBLE) AS "gift_card_revenue",
    CAST("is_gift_card" AS BOOLEAN) AS "is_gift_card",
    CAST("order_source" AS VARCHAR) AS "order_source",
    CAST("state" AS VARCHAR) AS "state",
    CAST("country_code" AS VARCHAR) AS "country_code",
    CAST("line_item_count" AS BIGINT) AS "line_item_count",
    CAST("highest_priced_product" AS DOUBLE) AS "highest_priced_product",
    CAST("lowest_priced_product" AS DOUBLE) AS "lowest_priced_product",
    CAST("currency" AS VARCHAR) AS "currency",
    CAST("fulfillment_status" AS VARCHAR) AS "fulfillment_status",
    CAST("user_id" AS VARCHAR) AS "user_id",
    CAST("user" AS VARCHAR) AS "user",
    CAST("location_id" AS VARCHAR) AS "location_id",
    CAST("pos_id" AS VARCHAR) AS "pos_id",
    CAST("processiong_method" AS VARCHAR) AS "processing_method",
    CAST("source_identifier" AS VARCHAR) AS "source_identifier",
    CAST("gateway" AS VARCHAR) AS "gateway",
    CAST("location" AS VARCHAR) AS "location",
    CAST("pos" AS VARCHAR) AS "pos",
    CAST("app_id" AS VARCHAR) AS "app_id",
    CAST("cancelled_at" AS TIMESTAMPTZ) AS "cancelled_at",
    CAST("closed_at" AS TIMESTAMPTZ) AS "closed_at",
    CAST("cancel_reason" AS VARCHAR) AS "cancel_reason",
    CAST("sales_channel_id" AS VARCHAR) AS "sales_channel_id",
    CAST("sales_channel" AS VARCHAR) AS "sales_channel",
    CAST("customer_id" AS VARCHAR) AS "customer_id"
FROM shop_orders_core),
agg AS (
    SELECT CAST(timezone('UTC', order_timestamp) AS DATE) AS order_date,
           CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
           CAST(sum(CAST(revenue AS DECIMAL(38,6))) AS DOUBLE) AS revenue,
           CAST(sum(quantity) AS BIGINT) AS quantity
    FROM o GROUP BY 1
)
SELECT order_date, order_count, revenue, quantity, CAST(round(CAST(CAST(CAST(revenue AS DOUBLE) / nullif(CAST(order_count AS DOUBLE), 0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS avg_order_value FROM agg
