-- Shared first step of the advertising SQL: every element of status-200 poll
-- array bodies as one cumulative row with its reject reason (null if accepted).
SELECT p.account_id, p.seq, CAST(t.n AS INTEGER) AS element_no,
       CASE WHEN json_extract(e, '$.advertId') IS NULL THEN 0
            ELSE TRY_CAST(json_extract_string(e, '$.advertId') AS BIGINT) END AS campaign_id,
       CASE WHEN regexp_full_match(json_extract_string(e, '$.dates[0]'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(json_extract_string(e, '$.dates[0]') AS DATE) END AS day,
       date_trunc('second', timezone('UTC', p.captured_at) + INTERVAL 3 HOUR) AS api_received_at,
       CASE WHEN json_extract(e, '$.views') IS NULL THEN 0
            ELSE TRY_CAST(json_extract_string(e, '$.views') AS BIGINT) END AS views,
       CASE WHEN json_extract(e, '$.clicks') IS NULL THEN 0
            ELSE TRY_CAST(json_extract_string(e, '$.clicks') AS BIGINT) END AS clicks,
       CASE WHEN json_extract(e, '$.sum') IS NULL THEN CAST(0 AS DECIMAL(18,2))
            ELSE TRY_CAST(json_extract_string(e, '$.sum') AS DECIMAL(18,2)) END AS spent,
       CASE WHEN json_extract(e, '$.atbs') IS NULL THEN 0
            ELSE TRY_CAST(json_extract_string(e, '$.atbs') AS BIGINT) END AS baskets,
       CASE WHEN json_extract(e, '$.shks') IS NULL THEN 0
            ELSE TRY_CAST(json_extract_string(e, '$.shks') AS BIGINT) END AS orders,
       CASE WHEN json_extract(e, '$.sum_price') IS NULL THEN CAST(0 AS DECIMAL(18,2))
            ELSE TRY_CAST(json_extract_string(e, '$.sum_price') AS DECIMAL(18,2)) END AS revenue,
       CASE WHEN json_type(e, '$.views') = 'NULL' OR json_type(e, '$.clicks') = 'NULL'
                 OR json_type(e, '$.sum') = 'NULL' OR json_type(e, '$.atbs') = 'NULL'
                 OR json_type(e, '$.shks') = 'NULL' OR json_type(e, '$.sum_price') = 'NULL'
            THEN 'null_counter'
            WHEN NOT coalesce(regexp_full_match(json_extract_string(e, '$.dates[0]'),
                                                '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
                 OR TRY_CAST(json_extract_string(e, '$.dates[0]') AS DATE) IS NULL
            THEN 'bad_day' END AS reason
FROM (SELECT DISTINCT ON (seq) account_id, seq, captured_at, body
      FROM ad_stat_polls
      WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY') p,
     range(CAST(json_array_length(p.body) AS BIGINT)) t(n),
     LATERAL (SELECT json_extract(p.body, CAST(t.n AS INTEGER)) AS e) x
