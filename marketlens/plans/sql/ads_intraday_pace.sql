-- Hourly ledger sums, the day's spend so far, and the day before's by the same hour.
WITH hours AS (
    SELECT account_id, day, CAST(hour(api_received_at) AS INTEGER) AS hour,
           CAST(sum(views) AS BIGINT) AS views, CAST(sum(clicks) AS BIGINT) AS clicks,
           CAST(sum(spent) AS DECIMAL(18,2)) AS spent, CAST(sum(orders) AS BIGINT) AS orders,
           CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue
    FROM ({ad_increments}) GROUP BY ALL)
SELECT h.*,
       (SELECT CAST(sum(t.spent) AS DECIMAL(18,2)) FROM hours t
        WHERE t.account_id = h.account_id AND t.day = h.day AND t.hour <= h.hour) AS spent_to_hour,
       (SELECT CAST(sum(t.spent) AS DECIMAL(18,2)) FROM hours t
        WHERE t.account_id = h.account_id AND t.day = h.day - 1 AND t.hour <= h.hour) AS prev_spent_to_hour
FROM hours h
