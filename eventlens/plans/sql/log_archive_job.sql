-- Per log and UTC day, the events archived and the re-deliveries left out.
WITH read_behavior_log AS (
  WITH behavior AS (
    SELECT seq, user_id, item_id, category_id, behavior, epoch_s,
           make_timestamp(epoch_s * 1000000) AS ts
    FROM behavior_log
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
      AND behavior IS NOT NULL AND epoch_s IS NOT NULL
  )
  SELECT seq, user_id, item_id, category_id, behavior, ts FROM behavior
), read_access_log AS (
  WITH parts AS (
    SELECT seq, string_split(line, ' ') AS f FROM access_log
  ), fields AS (
    SELECT seq, len(f) AS n, f[1] AS ip, f[2] AS user_id, f[4] AS t, f[6] AS method, f[7] AS url
    FROM parts
  ), timed AS (
    SELECT *, CASE
        WHEN regexp_full_match(t, '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
          THEN try_strptime(t, '%d/%m/%Y:%H:%M:%S')
        WHEN regexp_full_match(t, '[0-9]{2}/[0-9]{2}/[0-9]{2}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
          THEN try_strptime(substr(t, 1, 6) || '20' || substr(t, 7), '%d/%m/%Y:%H:%M:%S')
      END AS ts
    FROM fields
  ), access AS (
    SELECT seq, ip, user_id, ts::TIMESTAMP AS ts, method, url, epoch(ts)::BIGINT AS es
    FROM timed
    WHERE n >= 7 AND ip <> '' AND method <> '' AND url <> '' AND ts IS NOT NULL
  )
  SELECT seq, ip, user_id, ts, method, url FROM access
), read_market_events AS (
  WITH market AS (
    SELECT seq, user_id, behavior, channel, epoch_ms, make_timestamp(epoch_ms * 1000) AS ts
    FROM market_events
    WHERE user_id IS NOT NULL AND behavior IS NOT NULL AND channel IS NOT NULL AND epoch_ms IS NOT NULL
  )
  SELECT seq, user_id, behavior, channel, ts FROM market
), read_ad_clicks AS (
  WITH clicks AS (
    SELECT seq, user_id, ad_id, province, city, epoch_s, make_timestamp(epoch_s * 1000000) AS ts
    FROM ad_clicks
    WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND province IS NOT NULL AND epoch_s IS NOT NULL
  ), numbered AS (
    SELECT *, ts::DATE AS click_day,
           row_number() OVER (PARTITION BY user_id, ad_id, ts::DATE ORDER BY epoch_s, seq) AS click_no,
           count(*) OVER (PARTITION BY user_id, ad_id, ts::DATE) AS day_clicks
    FROM clicks
  )
  SELECT seq, user_id, ad_id, province, city, ts FROM clicks
), read_login_events AS (
  SELECT seq, user_id, ip, event_type, make_timestamp(epoch_s * 1000000) AS ts
  FROM login_events
  WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND epoch_s IS NOT NULL
), read_order_events AS (
  SELECT seq, order_id, event_type, CASE WHEN tx_id <> '' THEN tx_id END AS tx_id,
         make_timestamp(epoch_s * 1000000) AS ts
  FROM order_events
  WHERE order_id IS NOT NULL AND event_type IS NOT NULL AND epoch_s IS NOT NULL
), read_receipts AS (
  SELECT seq, tx_id, pay_channel, make_timestamp(epoch_s * 1000000) AS ts
  FROM receipts
  WHERE tx_id IS NOT NULL AND tx_id <> '' AND epoch_s IS NOT NULL
), events AS (
  SELECT 'behavior_log' AS log, ts::DATE AS log_day, count(*) AS n FROM read_behavior_log GROUP BY user_id, item_id, category_id, behavior, ts
  UNION ALL SELECT 'access_log' AS log, ts::DATE AS log_day, count(*) AS n FROM read_access_log GROUP BY ip, user_id, ts, method, url
  UNION ALL SELECT 'market_events' AS log, ts::DATE AS log_day, count(*) AS n FROM read_market_events GROUP BY user_id, behavior, channel, ts
  UNION ALL SELECT 'ad_clicks' AS log, ts::DATE AS log_day, count(*) AS n FROM read_ad_clicks GROUP BY user_id, ad_id, province, city, ts
  UNION ALL SELECT 'login_events' AS log, ts::DATE AS log_day, count(*) AS n FROM read_login_events GROUP BY user_id, ip, event_type, ts
  UNION ALL SELECT 'order_events' AS log, ts::DATE AS log_day, count(*) AS n FROM read_order_events GROUP BY order_id, event_type, tx_id, ts
  UNION ALL SELECT 'receipts' AS log, ts::DATE AS log_day, count(*) AS n FROM read_receipts GROUP BY tx_id, pay_channel, ts
)
SELECT log, log_day, count(*)::BIGINT AS kept, (sum(n) - count(*))::BIGINT AS redelivered FROM events GROUP BY log, log_day
