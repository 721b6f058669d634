SELECT * FROM (VALUES
    (1, 'Entry', NULL),
    (2, 'Product Page', 'product'),
    (3, 'Cart', 'cart'),
    (4, 'Shipping', 'shipping'),
    (5, 'Billing', 'billing'),
    (6, 'Converted', 'thank_you')) AS t(stage_order, stage_name, page_type)
