-- Catalog products absent from the account's latest complete search run since they were added.
WITH responses AS (
    SELECT account_id, run_id, batch_no, captured_at, body,
           coalesce(json_type(body, '$.data.items') = 'ARRAY', false) AS delivered
    FROM (SELECT * REPLACE (CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS body)
          FROM search_responses)),
runs AS (
    SELECT account_id, run_id, min(start) AS start
    FROM (SELECT account_id, run_id, batch_no, min(captured_at) AS start, bool_or(delivered) AS delivered
          FROM responses GROUP BY ALL)
    GROUP BY account_id, run_id HAVING bool_and(delivered)),
seen AS (
    SELECT DISTINCT account_id, run_id,
           unnest(CAST(json_extract_string(body, '$.data.items[*].nmId') AS BIGINT[])) AS sku
    FROM responses WHERE delivered),
history AS (
    SELECT p.account_id, p.sku, r.start, s.sku IS NOT NULL AS present,
           row_number() OVER (PARTITION BY p.account_id, p.sku ORDER BY r.start, r.run_id) AS n,
           count(*) OVER (PARTITION BY p.account_id, p.sku) AS runs
    FROM (SELECT account_id, sku, min(added_at) AS added_at FROM sku_catalog
          WHERE sku IS NOT NULL GROUP BY ALL) p
    JOIN runs r ON r.account_id = p.account_id AND r.start >= p.added_at
    LEFT JOIN seen s ON s.account_id = p.account_id AND s.run_id = r.run_id AND s.sku = p.sku)
SELECT account_id, sku, any_value(runs) - coalesce(max(n) FILTER (WHERE present), 0) AS missed_runs,
       CAST(timezone('UTC', arg_max(start, n) FILTER (WHERE present)) + INTERVAL 3 HOUR AS DATE) - 1 AS last_seen
FROM history GROUP BY account_id, sku
HAVING any_value(runs) > coalesce(max(n) FILTER (WHERE present), 0)
