-- Every install with the user's latest earlier click.
WITH market AS (
  SELECT seq, user_id, behavior, channel, make_timestamp(epoch_ms * 1000) AS ts
  FROM market_events WHERE user_id IS NOT NULL AND behavior IS NOT NULL AND channel IS NOT NULL AND epoch_ms IS NOT NULL
), rows AS (
  SELECT *, max(CASE WHEN behavior = 'CLICK' THEN {'ts': ts, 'seq': seq, 'channel': channel} END)
            OVER (PARTITION BY user_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS click
  FROM market
)
SELECT seq AS install_seq, user_id, ts AS install_ts, channel AS install_channel, click.seq AS click_seq, click.ts AS click_ts,
       click.channel AS click_channel
FROM rows WHERE behavior = 'INSTALL'
