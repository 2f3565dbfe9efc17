-- Trusted account events: last landed line per event day and id, then key and type rules.
WITH
ev_parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(event_timestamp, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
         THEN try_cast(substr(event_timestamp, 1, 10) || ' ' || substr(event_timestamp, 12, 8) AS TIMESTAMP) END AS ts
  FROM login_feed
),
ev_last AS (
  SELECT *, CAST(ts AS DATE) AS batch_date FROM ev_parsed WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CAST(ts AS DATE), id ORDER BY landed_at DESC) = 1
),
events AS (
  SELECT batch_date, CAST(id AS BIGINT) AS id, ts AS event_timestamp, user_id, event_name
  FROM ev_last
  WHERE coalesce(id, '') <> '' AND regexp_matches(id, '^[+-]?\d+$') AND try_cast(id AS BIGINT) IS NOT NULL
    AND coalesce(user_id, '') <> '' AND coalesce(event_name, '') <> ''
)
SELECT * FROM events
