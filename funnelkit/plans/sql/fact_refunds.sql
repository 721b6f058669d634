SELECT order_item_refund_id, order_item_id, order_id,
       CAST(year(created_at) * 10000 + month(created_at) * 100 + day(created_at) AS INTEGER) AS refund_date_key,
       created_at AS refund_created_at,
       refund_amount_usd
FROM order_item_refunds
