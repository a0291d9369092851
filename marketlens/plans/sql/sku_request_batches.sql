-- Balanced consecutive batches of at most 50 SKUs per account:
-- parts = ceil(n / 50), size = ceil(n / parts), batch = r div size.
WITH skus AS (SELECT DISTINCT account_id, sku FROM sku_catalog WHERE sku IS NOT NULL),
numbered AS (
    SELECT account_id, sku,
           row_number() OVER (PARTITION BY account_id ORDER BY sku) - 1 AS r,
           count(*) OVER (PARTITION BY account_id) AS n
    FROM skus),
sized AS (
    SELECT *, (n + ((n + 49) // 50) - 1) // ((n + 49) // 50) AS size FROM numbered)
SELECT account_id, CAST(r // size AS INTEGER) AS batch_no, list(sku ORDER BY sku) AS skus,
       CAST(count(*) AS INTEGER) AS batch_size
FROM sized
GROUP BY account_id, r // size
