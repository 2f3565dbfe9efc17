-- Level lines naming two or more levels for one account, jurisdiction and instant, with the kept level.
WITH
lv_parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(event_timestamp, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
         THEN try_cast(regexp_extract(event_timestamp, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d+)?', 1) || ' '
                       || regexp_extract(event_timestamp, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d+)?', 2)
                       || regexp_extract(event_timestamp, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d+)?', 3) AS TIMESTAMP) END AS ts_full
  FROM level_feed
),
lv_ranked AS (
  SELECT *, CAST(ts_full AS DATE) AS batch_date,
         row_number() OVER (PARTITION BY CAST(ts_full AS DATE), user_id, jurisdiction, ts_full ORDER BY landed_at DESC) AS rn,
         coalesce(user_id, '') <> '' AND coalesce(jurisdiction, '') <> '' AS keys_ok,
         regexp_matches(level, '^[+-]?\d+$') AND try_cast(level AS BIGINT) IS NOT NULL AS types_ok
  FROM lv_parsed WHERE ts_full IS NOT NULL
),
usable AS (
  SELECT * FROM lv_ranked WHERE keys_ok AND types_ok
),
groups AS (
  SELECT user_id, jurisdiction, ts_full, list_sort(list(DISTINCT CAST(level AS BIGINT))) AS levels
  FROM usable GROUP BY user_id, jurisdiction, ts_full
  HAVING count(DISTINCT CAST(level AS BIGINT)) >= 2
),
kept AS (
  SELECT user_id, jurisdiction, ts_full, CASE WHEN keys_ok AND types_ok THEN CAST(level AS BIGINT) END AS kept_level
  FROM lv_ranked WHERE rn = 1
)
SELECT g.user_id, g.jurisdiction, g.ts_full AS event_timestamp, g.levels, k.kept_level
FROM groups g LEFT JOIN kept k USING (user_id, jurisdiction, ts_full)
