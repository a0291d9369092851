-- Shared step: every element of data.items of readable status-200 search
-- responses, with its funnel metrics and reject reason (null if accepted).
SELECT r.account_id, r.seq, CAST(t.n AS INTEGER) AS item_no,
       TRY_CAST(json_extract_string(i, '$.nmId') AS BIGINT) AS sku,
       json_extract_string(i, '$.text') AS keyword,
       CAST(timezone('UTC', r.captured_at) + INTERVAL 3 HOUR AS DATE) - 1 AS day,
       CASE WHEN json_extract(i, '$.frequency.current') IS NULL THEN 0
            ELSE TRY_CAST(json_extract_string(i, '$.frequency.current') AS BIGINT) END AS frequency,
       CASE WHEN json_extract(i, '$.avgPosition.current') IS NULL THEN 0
            ELSE TRY_CAST(json_extract_string(i, '$.avgPosition.current') AS DOUBLE) END AS rank,
       CASE WHEN json_extract(i, '$.openCard.current') IS NULL THEN 0
            ELSE TRY_CAST(json_extract_string(i, '$.openCard.current') AS BIGINT) END AS clicks,
       CASE WHEN json_extract(i, '$.addToCart.current') IS NULL THEN 0
            ELSE TRY_CAST(json_extract_string(i, '$.addToCart.current') AS BIGINT) END AS baskets,
       CASE WHEN json_extract(i, '$.orders.current') IS NULL THEN 0
            ELSE TRY_CAST(json_extract_string(i, '$.orders.current') AS BIGINT) END AS orders,
       CASE WHEN json_extract(i, '$.visibility.current') IS NULL THEN 0
            ELSE TRY_CAST(json_extract_string(i, '$.visibility.current') AS DOUBLE) END
           AS visibility_in_search,
       CASE WHEN json_extract(i, '$.openToCart.current') IS NULL THEN 0
            ELSE TRY_CAST(json_extract_string(i, '$.openToCart.current') AS BIGINT) END
           AS open_to_cart,
       json_type(i, '$.openToCart') = 'NULL' AS null_open_to_cart,
       CASE WHEN TRY_CAST(json_extract_string(i, '$.nmId') AS BIGINT) IS NULL THEN 'null_sku'
            WHEN json_extract_string(i, '$.text') IS NULL THEN 'null_keyword'
            WHEN json_type(i, '$.frequency') = 'NULL' OR json_type(i, '$.avgPosition') = 'NULL'
                 OR json_type(i, '$.openCard') = 'NULL' OR json_type(i, '$.addToCart') = 'NULL'
                 OR json_type(i, '$.orders') = 'NULL' OR json_type(i, '$.visibility') = 'NULL'
            THEN 'null_metric' END AS reason
FROM (SELECT DISTINCT ON (seq) account_id, seq, captured_at, body
      FROM search_responses
      WHERE http_status = 200 AND json_valid(body)
        AND json_type(body, '$.data.items') = 'ARRAY') r,
     range(CAST(json_array_length(json_extract(r.body, '$.data.items')) AS BIGINT)) t(n),
     LATERAL (SELECT json_extract(json_extract(r.body, '$.data.items'), CAST(t.n AS INTEGER)) AS i) x
