-- Top five categories by views per 1 h window sliding by 5 min; ties by smaller category_id.
WITH behavior AS (
  SELECT seq, user_id, item_id, category_id, behavior, epoch_s
  FROM behavior_log
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
    AND behavior IS NOT NULL AND epoch_s IS NOT NULL
), counts AS (
  SELECT category_id, (epoch_s // 300 - k) * 300 + 3600 AS we, count(*)::BIGINT AS view_count
  FROM behavior CROSS JOIN range(12) AS r(k)
  WHERE behavior = 'pv'
  GROUP BY 1, 2
), ranked AS (
  SELECT we, category_id, view_count,
         row_number() OVER (PARTITION BY we ORDER BY view_count DESC, category_id) AS rank
  FROM counts
)
SELECT make_timestamp(we * 1000000) AS window_end, rank::INTEGER AS rank, category_id, view_count
FROM ranked WHERE rank <= 5
