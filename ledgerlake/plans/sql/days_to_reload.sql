-- Event days before 2024-01-01 that got lines landing at or after it, per feed.
WITH
dep_parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(event_timestamp, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
         THEN try_cast(substr(event_timestamp, 1, 10) || ' ' || substr(event_timestamp, 12, 8) AS TIMESTAMP) END AS ts
  FROM deposit_feed
),
wd_parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(event_timestamp, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
         THEN try_cast(substr(event_timestamp, 1, 10) || ' ' || substr(event_timestamp, 12, 8) AS TIMESTAMP) END AS ts
  FROM withdrawal_feed
),
ev_parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(event_timestamp, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
         THEN try_cast(substr(event_timestamp, 1, 10) || ' ' || substr(event_timestamp, 12, 8) AS TIMESTAMP) END AS ts
  FROM login_feed
),
lv_parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(event_timestamp, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
         THEN try_cast(regexp_extract(event_timestamp, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d+)?', 1) || ' '
                       || regexp_extract(event_timestamp, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d+)?', 2)
                       || regexp_extract(event_timestamp, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d+)?', 3) AS TIMESTAMP) END AS ts_full
  FROM level_feed
)
SELECT feed, batch_date, count(*) AS late_lines FROM (
  SELECT 'login_feed' AS feed, CAST(ts AS DATE) AS batch_date, landed_at FROM ev_parsed
  UNION ALL SELECT 'deposit_feed', CAST(ts AS DATE), landed_at FROM dep_parsed
  UNION ALL SELECT 'withdrawal_feed', CAST(ts AS DATE), landed_at FROM wd_parsed
  UNION ALL SELECT 'level_feed', CAST(ts_full AS DATE), landed_at FROM lv_parsed
)
WHERE landed_at >= TIMESTAMP '2024-01-01 00:00:00' AND batch_date < DATE '2024-01-01'
GROUP BY feed, batch_date
