-- Currencies of curated deposits stamped exactly 2024-01-15 00:00:00.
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
load_deposit AS (
  SELECT * FROM deposits QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_date DESC) = 1
)
SELECT count(DISTINCT currency) AS qty_currency FROM load_deposit WHERE event_timestamp = TIMESTAMP '2024-01-15 00:00:00'
