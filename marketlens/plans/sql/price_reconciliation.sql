-- Before items left-joined to after items of the run over every landing of a page.
WITH items AS ({price_landed_items})
SELECT b.account_id, b.run_id, b.offer_id, b.product_id, b.min_price, b.price,
       a.offer_id AS offer_id_after, a.min_price AS min_price_after, a.price AS price_after,
       coalesce(b.min_price = a.min_price, false) AS equal_min_price,
       coalesce(b.price = a.price, false) AS equal_price
FROM (SELECT * FROM items WHERE snapshot = 'before') b
LEFT JOIN (SELECT * FROM items WHERE snapshot = 'after') a
  ON a.run_id = b.run_id AND a.offer_id IS NOT DISTINCT FROM b.offer_id
 AND a.product_id IS NOT DISTINCT FROM b.product_id
