-- Deposit-feed lines numbered in landing order.
SELECT row_number() OVER (ORDER BY landed_at) AS line_no, id, event_timestamp, user_id, amount, currency, tx_status, landed_at
FROM deposit_feed
