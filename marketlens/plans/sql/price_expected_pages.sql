-- Shared step: max(1, ceil(total / 1000)) pages from page 1's total; null if unreadable.
SELECT run_id, snapshot,
       CASE WHEN total IS NOT NULL THEN CAST(greatest(1, ceil(total / 1000.0)) AS BIGINT) END
           AS expected
FROM (SELECT run_id, snapshot,
             CASE WHEN json_valid(body)
                  THEN TRY_CAST(json_extract_string(body, '$.total') AS BIGINT) END AS total
      FROM ({price_first_pages})
      WHERE page_no = 1)
