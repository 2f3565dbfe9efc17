-- User dimension as text, as the CSV export reads back.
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
),
users AS (
  SELECT DISTINCT user_id FROM user_list WHERE coalesce(user_id, '') <> ''
),
du_per_day AS (
  SELECT user_id, batch_date, max(CASE WHEN event_name = 'login' THEN event_timestamp END) AS last_login
  FROM events WHERE batch_date BETWEEN DATE '2022-01-01' AND DATE '2024-06-30'
  GROUP BY user_id, batch_date
),
du_per_user AS (
  SELECT user_id, max(last_login) AS last_login, count(*) AS event_days FROM du_per_day GROUP BY user_id
),
dim_user AS (
  SELECT u.user_id, p.last_login
  FROM users u LEFT JOIN du_per_user p USING (user_id)
  WHERE p.last_login IS NOT NULL OR p.event_days IS NULL
     OR p.event_days < (DATE '2024-06-30' - DATE '2022-01-01' + 1)
)
SELECT user_id, strftime(last_login, '%Y-%m-%d %H:%M:%S') AS last_login FROM dim_user
