-- Search phrases over all SKUs, spellings that differ in case, white space or ё merged.
WITH phrases AS (
    SELECT *, trim(regexp_replace(replace(lower(keyword), 'ё', 'е'),
                                  '[\t\n\x0B\f\r\x{0085}\p{Z}]+', ' ', 'g')) AS phrase
    FROM ({search_queries}))
SELECT account_id, day, phrase, count(DISTINCT sku) AS skus, CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(sum(orders) AS BIGINT) AS orders,
       (min(CASE WHEN rank > 0 THEN {'rank': rank, 'sku': sku} END)).sku AS best_sku,
       min(CASE WHEN rank > 0 THEN rank END) AS best_rank
FROM phrases
GROUP BY account_id, day, phrase
