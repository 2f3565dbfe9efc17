-- Login-feed lines with whole-second wall-clock event times.
WITH
ev_parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(event_timestamp, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
         THEN try_cast(substr(event_timestamp, 1, 10) || ' ' || substr(event_timestamp, 12, 8) AS TIMESTAMP) END AS ts
  FROM login_feed
)
SELECT id, ts AS event_timestamp, user_id, event_name, landed_at FROM ev_parsed
