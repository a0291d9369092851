-- Shared step: every element of status-200 campaign list array bodies.
SELECT p.account_id, p.seq, CAST(t.n AS INTEGER) AS element_no,
       TRY_CAST(json_extract_string(e, '$.advertId') AS BIGINT) AS advert_id,
       TRY_CAST(json_extract_string(e, '$.status') AS INTEGER) AS status
FROM (SELECT DISTINCT ON (seq) account_id, seq, body
      FROM campaign_lists
      WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY') p,
     range(CAST(json_array_length(p.body) AS BIGINT)) t(n),
     LATERAL (SELECT json_extract(p.body, CAST(t.n AS INTEGER)) AS e) x
