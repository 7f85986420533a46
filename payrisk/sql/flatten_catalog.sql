-- One row per catalogue product.
SELECT merchant_id, CAST(pos AS INTEGER) AS position, p.sku, p.name, p.price, p.category
FROM (SELECT merchant_id, unnest(products) AS p, generate_subscripts(products, 1) AS pos FROM product_catalog)
