-- Rows of the seven logs that their readers reject, with the reason and the row as text.
WITH parts AS (
  SELECT seq, line, string_split(line, ' ') AS f FROM access_log
), fields AS (
  SELECT seq, line, len(f) AS n, f[1] AS ip, f[4] AS t, f[6] AS method, f[7] AS url FROM parts
), timed AS (
  SELECT *, CASE
      WHEN regexp_full_match(t, '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(t, '%d/%m/%Y:%H:%M:%S')
      WHEN regexp_full_match(t, '[0-9]{2}/[0-9]{2}/[0-9]{2}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(substr(t, 1, 6) || '20' || substr(t, 7), '%d/%m/%Y:%H:%M:%S')
    END AS ts
  FROM fields
)
SELECT 'access_log' AS source, seq, 'unparsable_line' AS reason, line AS raw
FROM timed
WHERE NOT coalesce(n >= 7 AND ip <> '' AND method <> '' AND url <> '' AND ts IS NOT NULL, false)
UNION ALL
SELECT 'behavior_log', seq, 'missing_field',
       concat_ws(',', seq::VARCHAR, coalesce(user_id::VARCHAR, ''), coalesce(item_id::VARCHAR, ''),
                 coalesce(category_id::VARCHAR, ''), coalesce(behavior, ''), coalesce(epoch_s::VARCHAR, ''))
FROM behavior_log
WHERE user_id IS NULL OR item_id IS NULL OR category_id IS NULL OR behavior IS NULL OR epoch_s IS NULL
UNION ALL
SELECT 'market_events', seq, 'missing_field',
       concat_ws(',', seq::VARCHAR, coalesce(user_id, ''), coalesce(behavior, ''), coalesce(channel, ''),
                 coalesce(epoch_ms::VARCHAR, ''))
FROM market_events
WHERE user_id IS NULL OR behavior IS NULL OR channel IS NULL OR epoch_ms IS NULL
UNION ALL
SELECT 'ad_clicks', seq, 'missing_field',
       concat_ws(',', seq::VARCHAR, coalesce(user_id::VARCHAR, ''), coalesce(ad_id::VARCHAR, ''),
                 coalesce(province, ''), coalesce(city, ''), coalesce(epoch_s::VARCHAR, ''))
FROM ad_clicks
WHERE user_id IS NULL OR ad_id IS NULL OR province IS NULL OR epoch_s IS NULL
UNION ALL
SELECT 'login_events', seq, 'missing_field',
       concat_ws(',', seq::VARCHAR, coalesce(user_id::VARCHAR, ''), coalesce(ip, ''),
                 coalesce(event_type, ''), coalesce(epoch_s::VARCHAR, ''))
FROM login_events
WHERE user_id IS NULL OR event_type IS NULL OR epoch_s IS NULL
UNION ALL
SELECT 'order_events', seq, 'missing_field',
       concat_ws(',', seq::VARCHAR, coalesce(order_id::VARCHAR, ''), coalesce(event_type, ''),
                 coalesce(tx_id, ''), coalesce(epoch_s::VARCHAR, ''))
FROM order_events
WHERE order_id IS NULL OR event_type IS NULL OR epoch_s IS NULL
UNION ALL
SELECT 'receipts', seq, 'missing_field',
       concat_ws(',', seq::VARCHAR, coalesce(tx_id, ''), coalesce(pay_channel, ''),
                 coalesce(epoch_s::VARCHAR, ''))
FROM receipts
WHERE tx_id IS NULL OR tx_id = '' OR epoch_s IS NULL
