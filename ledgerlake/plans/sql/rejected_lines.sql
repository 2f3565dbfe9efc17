-- Every landing line that misses the trusted layer, with the first rule that removed it.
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
),
ev_ranked AS (
  SELECT *, CAST(ts AS DATE) AS batch_date,
         row_number() OVER (PARTITION BY CAST(ts AS DATE), id ORDER BY landed_at DESC) AS rn,
         coalesce(id, '') <> '' AS keys_ok,
         regexp_matches(id, '^[+-]?\d+$') AND try_cast(id AS BIGINT) IS NOT NULL AND coalesce(user_id, '') <> '' AND coalesce(event_name, '') <> '' AS types_ok
  FROM ev_parsed WHERE ts IS NOT NULL
),
dep_ranked AS (
  SELECT *, CAST(ts AS DATE) AS batch_date,
         row_number() OVER (PARTITION BY CAST(ts AS DATE), id ORDER BY landed_at DESC) AS rn,
         coalesce(id, '') <> '' AS keys_ok,
         regexp_matches(id, '^[+-]?\d+$') AND try_cast(id AS BIGINT) IS NOT NULL AND coalesce(user_id, '') <> '' AND (coalesce(amount, '') = '' OR amount = 'NaN' OR regexp_matches(amount, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')) AND coalesce(currency, '') <> '' AND coalesce(tx_status, '') <> '' AS types_ok
  FROM dep_parsed WHERE ts IS NOT NULL
),
wd_ranked AS (
  SELECT *, CAST(ts AS DATE) AS batch_date,
         row_number() OVER (PARTITION BY CAST(ts AS DATE), id ORDER BY landed_at DESC) AS rn,
         coalesce(id, '') <> '' AS keys_ok,
         regexp_matches(id, '^[+-]?\d+$') AND try_cast(id AS BIGINT) IS NOT NULL AND coalesce(user_id, '') <> '' AND (coalesce(amount, '') = '' OR amount = 'NaN' OR regexp_matches(amount, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')) AND coalesce(interface, '') <> '' AND coalesce(currency, '') <> '' AND coalesce(tx_status, '') <> '' AS types_ok
  FROM wd_parsed WHERE ts IS NOT NULL
),
lv_ranked AS (
  SELECT *, CAST(ts_full AS DATE) AS batch_date,
         row_number() OVER (PARTITION BY CAST(ts_full AS DATE), user_id, jurisdiction, ts_full ORDER BY landed_at DESC) AS rn,
         coalesce(user_id, '') <> '' AND coalesce(jurisdiction, '') <> '' AS keys_ok,
         regexp_matches(level, '^[+-]?\d+$') AND try_cast(level AS BIGINT) IS NOT NULL AS types_ok
  FROM lv_parsed WHERE ts_full IS NOT NULL
)
SELECT 'login_feed' AS feed, landed_at, event_timestamp, 'bad_timestamp' AS reason FROM ev_parsed WHERE ts IS NULL
UNION ALL
SELECT 'login_feed', landed_at, event_timestamp, 'superseded' FROM ev_ranked WHERE rn > 1
UNION ALL
SELECT 'login_feed', landed_at, event_timestamp, CASE WHEN NOT keys_ok THEN 'empty_key' ELSE 'bad_type' END
  FROM ev_ranked WHERE rn = 1 AND NOT (keys_ok AND types_ok)
UNION ALL
SELECT 'deposit_feed' AS feed, landed_at, event_timestamp, 'bad_timestamp' AS reason FROM dep_parsed WHERE ts IS NULL
UNION ALL
SELECT 'deposit_feed', landed_at, event_timestamp, 'superseded' FROM dep_ranked WHERE rn > 1
UNION ALL
SELECT 'deposit_feed', landed_at, event_timestamp, CASE WHEN NOT keys_ok THEN 'empty_key' ELSE 'bad_type' END
  FROM dep_ranked WHERE rn = 1 AND NOT (keys_ok AND types_ok)
UNION ALL
SELECT 'withdrawal_feed' AS feed, landed_at, event_timestamp, 'bad_timestamp' AS reason FROM wd_parsed WHERE ts IS NULL
UNION ALL
SELECT 'withdrawal_feed', landed_at, event_timestamp, 'superseded' FROM wd_ranked WHERE rn > 1
UNION ALL
SELECT 'withdrawal_feed', landed_at, event_timestamp, CASE WHEN NOT keys_ok THEN 'empty_key' ELSE 'bad_type' END
  FROM wd_ranked WHERE rn = 1 AND NOT (keys_ok AND types_ok)
UNION ALL
SELECT 'level_feed' AS feed, landed_at, event_timestamp, 'bad_timestamp' AS reason FROM lv_parsed WHERE ts_full IS NULL
UNION ALL
SELECT 'level_feed', landed_at, event_timestamp, 'superseded' FROM lv_ranked WHERE rn > 1
UNION ALL
SELECT 'level_feed', landed_at, event_timestamp, CASE WHEN NOT keys_ok THEN 'empty_key' ELSE 'bad_type' END
  FROM lv_ranked WHERE rn = 1 AND NOT (keys_ok AND types_ok)
