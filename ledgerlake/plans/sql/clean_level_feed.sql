-- Trusted level changes: last landed line per day, account, jurisdiction and exact instant.
WITH
lv_parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(event_timestamp, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
         THEN try_cast(regexp_extract(event_timestamp, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d+)?', 1) || ' '
                       || regexp_extract(event_timestamp, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d+)?', 2)
                       || regexp_extract(event_timestamp, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d+)?', 3) AS TIMESTAMP) END AS ts_full
  FROM level_feed
),
lv_last AS (
  SELECT *, CAST(ts_full AS DATE) AS batch_date FROM lv_parsed WHERE ts_full IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CAST(ts_full AS DATE), user_id, jurisdiction, ts_full ORDER BY landed_at DESC) = 1
),
levels AS (
  SELECT batch_date, user_id, jurisdiction, CAST(level AS BIGINT) AS level,
         date_trunc('second', ts_full) AS event_timestamp, landed_at
  FROM lv_last
  WHERE coalesce(user_id, '') <> '' AND coalesce(jurisdiction, '') <> ''
    AND regexp_matches(level, '^[+-]?\d+$') AND try_cast(level AS BIGINT) IS NOT NULL
)
SELECT batch_date, user_id, jurisdiction, level, event_timestamp FROM levels
