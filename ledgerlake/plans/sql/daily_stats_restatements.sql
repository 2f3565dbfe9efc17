-- Daily statistics that differ between their publication at midnight and now.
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
-- For every transaction and jurisdiction, the level of the latest change dated on or before its day.
tx_levels AS (
  SELECT t.*, l.jurisdiction, l.level
  FROM tx t JOIN fact_levels l ON l.user_id = t.user_id AND l.batch_date <= t.date
  QUALIFY row_number() OVER (PARTITION BY t.kind, t.date, t.id, l.jurisdiction ORDER BY l.batch_date DESC) = 1
),
final_seg AS (
  SELECT date, level, jurisdiction, count(DISTINCT user_id) AS total_active_users FROM tx_levels GROUP BY ALL
),
final AS (
SELECT a.date, a.currency, a.level, a.jurisdiction, s.total_active_users,
       count(DISTINCT CASE WHEN kind = 'withdrawal' THEN user_id END) AS total_distinct_withdrawal_users,
       count(DISTINCT CASE WHEN kind = 'deposit' THEN user_id END) AS total_distinct_deposit_users,
       coalesce(sum(CASE WHEN kind = 'withdrawal' THEN amount END), 0) AS total_withdrawal_amount,
       coalesce(sum(CASE WHEN kind = 'deposit' THEN amount END), 0) AS total_deposit_amount
FROM tx_levels a JOIN final_seg s USING (date, level, jurisdiction)
GROUP BY a.date, a.currency, a.level, a.jurisdiction, s.total_active_users
),
dep_early AS (
  SELECT *,
    CASE WHEN regexp_matches(event_timestamp, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
         THEN try_cast(substr(event_timestamp, 1, 10) || ' ' || substr(event_timestamp, 12, 8) AS TIMESTAMP) END AS ts
  FROM deposit_feed
),
dep_early_last AS (
  SELECT *, CAST(ts AS DATE) AS batch_date FROM dep_early WHERE ts IS NOT NULL AND landed_at < CAST(ts AS DATE) + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY CAST(ts AS DATE), id ORDER BY landed_at DESC) = 1
),
early_deposits AS (
  SELECT batch_date, CAST(id AS BIGINT) AS id, ts AS event_timestamp, user_id,
         CASE WHEN regexp_matches(amount, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN CAST(amount AS DOUBLE) END AS amount,
         currency, tx_status
  FROM dep_early_last
  WHERE coalesce(id, '') <> '' AND regexp_matches(id, '^[+-]?\d+$') AND try_cast(id AS BIGINT) IS NOT NULL
    AND coalesce(user_id, '') <> '' AND coalesce(currency, '') <> '' AND coalesce(tx_status, '') <> ''
    AND (coalesce(amount, '') = '' OR amount = 'NaN' OR regexp_matches(amount, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'))
),
wd_early AS (
  SELECT *,
    CASE WHEN regexp_matches(event_timestamp, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
         THEN try_cast(substr(event_timestamp, 1, 10) || ' ' || substr(event_timestamp, 12, 8) AS TIMESTAMP) END AS ts
  FROM withdrawal_feed
),
wd_early_last AS (
  SELECT *, CAST(ts AS DATE) AS batch_date FROM wd_early WHERE ts IS NOT NULL AND landed_at < CAST(ts AS DATE) + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY CAST(ts AS DATE), id ORDER BY landed_at DESC) = 1
),
early_withdrawals AS (
  SELECT batch_date, CAST(id AS BIGINT) AS id, ts AS event_timestamp, user_id,
         CASE WHEN regexp_matches(amount, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN CAST(amount AS DOUBLE) END AS amount,
         interface, currency, tx_status
  FROM wd_early_last
  WHERE coalesce(id, '') <> '' AND regexp_matches(id, '^[+-]?\d+$') AND try_cast(id AS BIGINT) IS NOT NULL
    AND coalesce(user_id, '') <> '' AND coalesce(currency, '') <> '' AND coalesce(tx_status, '') <> ''
    AND coalesce(interface, '') <> ''
    AND (coalesce(amount, '') = '' OR amount = 'NaN' OR regexp_matches(amount, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'))
),
early_tx AS (
  SELECT 'deposit' AS kind, batch_date AS date, id, user_id, currency, amount FROM early_deposits
  UNION ALL
  SELECT 'withdrawal', batch_date, id, user_id, currency, amount FROM early_withdrawals
),
-- For every account and day with transactions, the level lines landed by that midnight, each key's last.
seen_lines AS (
  SELECT d.date, l.*, CAST(ts_full AS DATE) AS batch_date
  FROM (SELECT DISTINCT user_id, date FROM early_tx) d
  JOIN lv_parsed l ON l.user_id = d.user_id AND CAST(l.ts_full AS DATE) <= d.date AND l.landed_at < d.date + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY d.date, l.user_id, l.jurisdiction, l.ts_full ORDER BY l.landed_at DESC) = 1
),
seen_levels AS (
  SELECT date, user_id, jurisdiction, CAST(level AS BIGINT) AS level FROM seen_lines
  WHERE coalesce(jurisdiction, '') <> '' AND regexp_matches(level, '^[+-]?\d+$') AND try_cast(level AS BIGINT) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY date, user_id, jurisdiction
                             ORDER BY batch_date DESC, date_trunc('second', ts_full) DESC, landed_at DESC) = 1
),
early_tx_levels AS (
  SELECT t.*, l.jurisdiction, l.level FROM early_tx t JOIN seen_levels l ON l.user_id = t.user_id AND l.date = t.date
),
published_seg AS (
  SELECT date, level, jurisdiction, count(DISTINCT user_id) AS total_active_users FROM early_tx_levels GROUP BY ALL
),
published AS (
SELECT a.date, a.currency, a.level, a.jurisdiction, s.total_active_users,
       count(DISTINCT CASE WHEN kind = 'withdrawal' THEN user_id END) AS total_distinct_withdrawal_users,
       count(DISTINCT CASE WHEN kind = 'deposit' THEN user_id END) AS total_distinct_deposit_users,
       coalesce(sum(CASE WHEN kind = 'withdrawal' THEN amount END), 0) AS total_withdrawal_amount,
       coalesce(sum(CASE WHEN kind = 'deposit' THEN amount END), 0) AS total_deposit_amount
FROM early_tx_levels a JOIN published_seg s USING (date, level, jurisdiction)
GROUP BY a.date, a.currency, a.level, a.jurisdiction, s.total_active_users
)
SELECT date, currency, level, jurisdiction,
       CASE WHEN p.total_active_users IS NULL THEN 'added' WHEN f.total_active_users IS NULL THEN 'removed' ELSE 'changed' END AS change,
       p.total_active_users, f.total_active_users, p.total_deposit_amount, f.total_deposit_amount,
       p.total_withdrawal_amount, f.total_withdrawal_amount
FROM published p FULL JOIN final f USING (date, currency, level, jurisdiction)
WHERE p.total_active_users IS NULL OR f.total_active_users IS NULL
   OR p.total_active_users <> f.total_active_users
   OR p.total_distinct_withdrawal_users <> f.total_distinct_withdrawal_users
   OR p.total_distinct_deposit_users <> f.total_distinct_deposit_users
   OR abs(p.total_deposit_amount - f.total_deposit_amount) > 1e-9 * greatest(abs(p.total_deposit_amount), abs(f.total_deposit_amount))
   OR abs(p.total_withdrawal_amount - f.total_withdrawal_amount) > 1e-9 * greatest(abs(p.total_withdrawal_amount), abs(f.total_withdrawal_amount))
