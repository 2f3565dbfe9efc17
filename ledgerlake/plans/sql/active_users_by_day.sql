-- Snapshot rows per day.
WITH
dep_parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(event_timestamp, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
         THEN try_cast(substr(event_timestamp, 1, 10) || ' ' || substr(event_timestamp, 12, 8) AS TIMESTAMP) END AS ts
  FROM deposit_feed
),
dep_last AS (
  SELECT *, CAST(ts AS DATE) AS batch_date FROM dep_parsed WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CAST(ts AS DATE), id ORDER BY landed_at DESC) = 1
),
deposits AS (
  SELECT batch_date, CAST(id AS BIGINT) AS id, ts AS event_timestamp, user_id,
         CASE WHEN regexp_matches(amount, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN CAST(amount AS DOUBLE) END AS amount,
         currency, tx_status
  FROM dep_last
  WHERE coalesce(id, '') <> '' AND regexp_matches(id, '^[+-]?\d+$') AND try_cast(id AS BIGINT) IS NOT NULL
    AND coalesce(user_id, '') <> '' AND coalesce(currency, '') <> '' AND coalesce(tx_status, '') <> ''
    AND (coalesce(amount, '') = '' OR amount = 'NaN' OR regexp_matches(amount, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'))
),
wd_parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(event_timestamp, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
         THEN try_cast(substr(event_timestamp, 1, 10) || ' ' || substr(event_timestamp, 12, 8) AS TIMESTAMP) END AS ts
  FROM withdrawal_feed
),
wd_last AS (
  SELECT *, CAST(ts AS DATE) AS batch_date FROM wd_parsed WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CAST(ts AS DATE), id ORDER BY landed_at DESC) = 1
),
withdrawals AS (
  SELECT batch_date, CAST(id AS BIGINT) AS id, ts AS event_timestamp, user_id,
         CASE WHEN regexp_matches(amount, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN CAST(amount AS DOUBLE) END AS amount,
         interface, currency, tx_status
  FROM wd_last
  WHERE coalesce(id, '') <> '' AND regexp_matches(id, '^[+-]?\d+$') AND try_cast(id AS BIGINT) IS NOT NULL
    AND coalesce(user_id, '') <> '' AND coalesce(currency, '') <> '' AND coalesce(tx_status, '') <> ''
    AND coalesce(interface, '') <> ''
    AND (coalesce(amount, '') = '' OR amount = 'NaN' OR regexp_matches(amount, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'))
),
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
snap_counts AS (
  SELECT user_id, batch_date AS date, 1 AS d, 0 AS w, 0 AS l FROM deposits
  UNION ALL SELECT user_id, batch_date, 0, 1, 0 FROM withdrawals
  UNION ALL SELECT user_id, batch_date, 0, 0, 1 FROM events WHERE event_name IN ('login', '2falogin', 'login_api')
),
snapshot AS (
  SELECT user_id, date, CAST(sum(d) AS BIGINT) AS qty_deposits, CAST(sum(w) AS BIGINT) AS qty_withdrawals,
         CAST(sum(l) AS BIGINT) AS qty_logins, sum(d) + sum(w) > 0 AS is_active
  FROM snap_counts
  WHERE user_id IN (SELECT user_id FROM users)
  GROUP BY user_id, date
)
SELECT date, count(*) AS total_active_users FROM snapshot GROUP BY date ORDER BY date
