-- Moscow poll time, today and yesterday with their dd.MM.yyyy labels, per landing.
WITH t AS (
    SELECT DISTINCT ON (seq) seq,
           date_trunc('second', timezone('UTC', captured_at) + INTERVAL 3 HOUR) AS moscow_time
    FROM ad_stat_polls)
SELECT seq, moscow_time, CAST(moscow_time AS DATE) AS today,
       CAST(moscow_time AS DATE) - 1 AS yesterday,
       strftime(CAST(moscow_time AS DATE), '%d.%m.%Y') AS today_label,
       strftime(CAST(moscow_time AS DATE) - 1, '%d.%m.%Y') AS yesterday_label
FROM t
