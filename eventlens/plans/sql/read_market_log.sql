-- Valid app-marketing rows with a millisecond UTC event time.
WITH market AS (
  SELECT seq, user_id, behavior, channel, epoch_ms, make_timestamp(epoch_ms * 1000) AS ts
  FROM market_events
  WHERE user_id IS NOT NULL AND behavior IS NOT NULL AND channel IS NOT NULL AND epoch_ms IS NOT NULL
)
SELECT seq, user_id, behavior, channel, ts FROM market
