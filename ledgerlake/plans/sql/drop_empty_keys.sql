-- Level lines whose account, jurisdiction and event time are non-empty.
SELECT user_id, jurisdiction, level, event_timestamp, landed_at FROM level_feed
WHERE coalesce(user_id, '') <> '' AND coalesce(jurisdiction, '') <> '' AND coalesce(event_timestamp, '') <> ''
