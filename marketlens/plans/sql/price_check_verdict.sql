-- Per run: comparison rows and whether every row kept both prices.
WITH items AS ({price_items}),
expected AS ({price_expected_pages}),
snap AS (
    SELECT i.* FROM items i JOIN expected e USING (run_id, snapshot)
    WHERE i.page_no BETWEEN 1 AND e.expected),
comparison AS (
    SELECT b.run_id,
           coalesce(b.min_price = a.min_price, false) AND coalesce(b.price = a.price, false) AS ok
    FROM (SELECT * FROM snap WHERE snapshot = 'before') b
    LEFT JOIN (SELECT * FROM snap WHERE snapshot = 'after') a
      ON a.run_id = b.run_id AND a.offer_id IS NOT DISTINCT FROM b.offer_id
     AND a.product_id IS NOT DISTINCT FROM b.product_id),
runs AS (SELECT run_id, min(account_id) AS account_id FROM price_pages GROUP BY run_id)
SELECT r.account_id, r.run_id, count(c.run_id) AS rows, coalesce(bool_and(c.ok), true) AS verdict
FROM runs r LEFT JOIN comparison c USING (run_id)
GROUP BY r.account_id, r.run_id
