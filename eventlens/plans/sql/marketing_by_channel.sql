-- Events per channel and behaviour in 1 h windows sliding by 5 s, without UNINSTALL.
WITH market AS (
  SELECT seq, user_id, behavior, channel, epoch_ms, make_timestamp(epoch_ms * 1000) AS ts
  FROM market_events
  WHERE user_id IS NOT NULL AND behavior IS NOT NULL AND channel IS NOT NULL AND epoch_ms IS NOT NULL
)
SELECT make_timestamp((epoch_ms // 5000 - k) * 5000 * 1000) AS window_start,
       make_timestamp(((epoch_ms // 5000 - k) * 5000 + 3600000) * 1000) AS window_end,
       channel, behavior, count(*)::BIGINT AS event_count
FROM market CROSS JOIN range(720) AS r(k)
WHERE behavior <> 'UNINSTALL'
GROUP BY 1, 2, 3, 4
