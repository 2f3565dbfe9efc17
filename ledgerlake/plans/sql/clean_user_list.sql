-- Listed accounts: distinct non-empty ids, exactly as written.
WITH
users AS (
  SELECT DISTINCT user_id FROM user_list WHERE coalesce(user_id, '') <> ''
)
SELECT user_id FROM users
