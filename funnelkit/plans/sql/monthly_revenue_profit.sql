WITH o AS (SELECT DISTINCT * FROM web_orders WHERE created_at IS NOT NULL),
r AS (SELECT DISTINCT * FROM order_item_refunds WHERE created_at IS NOT NULL),
om AS (
    SELECT CAST(date_trunc('month', created_at) AS DATE) AS month,
           count(DISTINCT order_id) AS orders,
           CAST(coalesce(sum(price_usd), 0) AS DECIMAL(20,2)) AS revenue_usd,
           CAST(coalesce(sum(cogs_usd), 0) AS DECIMAL(20,2)) AS cogs_usd,
           CAST(coalesce(sum(price_usd - cogs_usd), 0) AS DECIMAL(21,2)) AS profit_usd
    FROM o GROUP BY 1
),
rm AS (
    SELECT CAST(date_trunc('month', created_at) AS DATE) AS month,
           count(DISTINCT order_item_refund_id) AS refunds,
           CAST(coalesce(sum(refund_amount_usd), 0) AS DECIMAL(20,2)) AS refund_usd
    FROM r GROUP BY 1
)
SELECT coalesce(om.month, rm.month) AS month,
       coalesce(om.orders, 0) AS orders,
       coalesce(om.revenue_usd, 0) AS revenue_usd,
       coalesce(om.cogs_usd, 0) AS cogs_usd,
       coalesce(om.profit_usd, 0) AS profit_usd,
       coalesce(rm.refunds, 0) AS refunds,
       coalesce(rm.refund_usd, 0) AS refund_usd,
       CAST(coalesce(om.revenue_usd, 0) - coalesce(rm.refund_usd, 0) AS DECIMAL(21,2)) AS net_revenue_usd
FROM om FULL OUTER JOIN rm ON om.month = rm.month
ORDER BY month
