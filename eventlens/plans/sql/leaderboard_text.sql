-- Each window's top-five items as one text block.
WITH behavior AS (
  SELECT seq, user_id, item_id, category_id, behavior, epoch_s
  FROM behavior_log
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
    AND behavior IS NOT NULL AND epoch_s IS NOT NULL
), counts AS (
  SELECT item_id, (epoch_s // 300 - k) * 300 + 3600 AS we, count(*)::BIGINT AS view_count
  FROM behavior CROSS JOIN range(12) AS r(k)
  WHERE behavior = 'pv'
  GROUP BY 1, 2
), ranked AS (
  SELECT we, item_id, view_count,
         row_number() OVER (PARTITION BY we ORDER BY view_count DESC, item_id) AS rank
  FROM counts
)
SELECT make_timestamp(we * 1000000) AS window_end,
       'time: ' || strftime(make_timestamp(we * 1000000), '%Y-%m-%d %H:%M:%S') || chr(10)
       || string_agg('Top' || rank || ': item_id=' || item_id || ' views=' || view_count, chr(10) ORDER BY rank)
       || chr(10) || repeat('=', 21) AS text
FROM ranked WHERE rank <= 5
GROUP BY we
