-- Distinct accounts that moved money per day, level and jurisdiction.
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
)
SELECT date, level, jurisdiction, total_active_users FROM seg
