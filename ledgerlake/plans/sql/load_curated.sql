-- Rows of each curated table after loading the whole span.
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
),
fact_levels AS (
  SELECT * FROM levels
  QUALIFY row_number() OVER (PARTITION BY user_id, jurisdiction, batch_date ORDER BY event_timestamp DESC, landed_at DESC) = 1
),
tx AS (
  SELECT 'deposit' AS kind, batch_date AS date, id, user_id, currency, amount FROM deposits
  UNION ALL
  SELECT 'withdrawal', batch_date, id, user_id, currency, amount FROM withdrawals
),
tx_levels AS (
  SELECT t.*, l.jurisdiction, l.level
  FROM tx t JOIN fact_levels l ON l.user_id = t.user_id AND l.batch_date <= t.date
  QUALIFY row_number() OVER (PARTITION BY t.kind, t.date, t.id, l.jurisdiction ORDER BY l.batch_date DESC) = 1
),
seg AS (
  SELECT date, level, jurisdiction, count(DISTINCT user_id) AS total_active_users FROM tx_levels GROUP BY ALL
),
stats AS (
  SELECT a.date, a.currency, a.level, a.jurisdiction, s.total_active_users,
         count(DISTINCT CASE WHEN kind = 'withdrawal' THEN user_id END) AS total_distinct_withdrawal_users,
         count(DISTINCT CASE WHEN kind = 'deposit' THEN user_id END) AS total_distinct_deposit_users,
         coalesce(sum(CASE WHEN kind = 'withdrawal' THEN amount END), 0) AS total_withdrawal_amount,
         coalesce(sum(CASE WHEN kind = 'deposit' THEN amount END), 0) AS total_deposit_amount
  FROM tx_levels a JOIN seg s USING (date, level, jurisdiction)
  GROUP BY a.date, a.currency, a.level, a.jurisdiction, s.total_active_users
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
),
load_deposit AS (
  SELECT * FROM deposits QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_date DESC) = 1
),
load_withdrawal AS (
  SELECT * FROM withdrawals QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_date DESC) = 1
)
SELECT 'dim_user' AS table_name, count(*) AS rows FROM dim_user
UNION ALL SELECT 'dim_user_jurisdiction', count(*) FROM (SELECT DISTINCT user_id, jurisdiction FROM fact_levels)
UNION ALL SELECT 'deposit', count(*) FROM load_deposit
UNION ALL SELECT 'withdrawal', count(*) FROM load_withdrawal
UNION ALL SELECT 'user_level', count(*) FROM fact_levels
UNION ALL SELECT 'user_daily_snapshot', count(*) FROM snapshot
UNION ALL SELECT 'daily_stats', count(*) FROM stats
