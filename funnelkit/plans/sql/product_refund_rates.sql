WITH items AS (SELECT DISTINCT * FROM order_items),
refunds AS (SELECT DISTINCT * FROM order_item_refunds),
sold AS (
    SELECT DISTINCT product_id, order_item_id FROM items
    WHERE product_id IS NOT NULL AND order_item_id IS NOT NULL
),
refund_per_item AS (
    SELECT order_item_id, sum(refund_amount_usd) AS refund, count(*) AS refund_rows
    FROM refunds WHERE order_item_id IS NOT NULL GROUP BY 1
),
per_product AS (
    SELECT s.product_id, count(*) AS items_sold, count(r.refund_rows) AS items_refunded,
           sum(r.refund) AS refund_usd
    FROM sold s LEFT JOIN refund_per_item r USING (order_item_id)
    GROUP BY 1
),
names AS (SELECT product_id, min(product_name) AS product_name FROM products GROUP BY 1),
ids AS (SELECT DISTINCT product_id FROM order_items WHERE product_id IS NOT NULL)
SELECT ids.product_id, names.product_name,
       coalesce(p.items_sold, 0) AS items_sold,
       coalesce(p.items_refunded, 0) AS items_refunded,
       CASE WHEN (coalesce(p.items_sold, 0)) > 0 THEN CAST(sign(coalesce(p.items_refunded, 0)) * ((abs(coalesce(p.items_refunded, 0))::HUGEINT * 20000 + (coalesce(p.items_sold, 0))) // (2 * (coalesce(p.items_sold, 0)))) AS DOUBLE) / 100 END AS refund_rate,
       CAST(coalesce(p.refund_usd, 0) AS DECIMAL(20,2)) AS refund_usd
FROM ids
LEFT JOIN per_product p USING (product_id)
LEFT JOIN names USING (product_id)
