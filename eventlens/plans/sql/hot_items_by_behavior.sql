-- Top five items per behaviour and 1 h window sliding by 5 min, for pv, cart, fav and buy.
WITH behavior AS (
  SELECT seq, user_id, item_id, category_id, behavior, epoch_s
  FROM behavior_log
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
    AND behavior IS NOT NULL AND epoch_s IS NOT NULL
), counts AS (
  SELECT behavior, item_id, (epoch_s // 300 - k) * 300 + 3600 AS we, count(*)::BIGINT AS event_count
  FROM behavior CROSS JOIN range(12) AS r(k)
  WHERE behavior IN ('pv', 'cart', 'fav', 'buy')
  GROUP BY 1, 2, 3
), ranked AS (
  SELECT behavior, we, item_id, event_count,
         row_number() OVER (PARTITION BY behavior, we ORDER BY event_count DESC, item_id) AS rank
  FROM counts
)
SELECT behavior, make_timestamp(we * 1000000) AS window_end, rank::INTEGER AS rank, item_id, event_count
FROM ranked WHERE rank <= 5
