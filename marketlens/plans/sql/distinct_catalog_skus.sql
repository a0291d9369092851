-- Each account's distinct non-null catalog SKUs.
SELECT DISTINCT account_id, sku FROM sku_catalog WHERE sku IS NOT NULL
