-- Trusted withdrawals: last landed line per event day and id, then key and type rules.
WITH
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
)
SELECT * FROM withdrawals
