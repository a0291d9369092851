-- Shared step: items of every readable price page landing with exact decimal prices.
SELECT p.account_id, p.run_id, p.snapshot, p.page_no, p.seq, CAST(t.n AS INTEGER) AS item_no,
       json_extract_string(i, '$.offer_id') AS offer_id,
       TRY_CAST(json_extract_string(i, '$.product_id') AS BIGINT) AS product_id,
       TRY_CAST(json_extract_string(i, '$.price.price') AS DECIMAL(18,2)) AS price,
       TRY_CAST(json_extract_string(i, '$.price.min_price') AS DECIMAL(18,2)) AS min_price
FROM ({price_readable_pages}) p,
     range(CAST(json_array_length(json_extract(p.body, '$.items')) AS BIGINT)) t(n),
     LATERAL (SELECT json_extract(json_extract(p.body, '$.items'), CAST(t.n AS INTEGER)) AS i) x
