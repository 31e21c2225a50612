-- The hot-items ranking under the column names of the SQL form.
WITH behavior AS (
  SELECT seq, user_id, item_id, category_id, behavior, epoch_s
  FROM behavior_log
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
    AND behavior IS NOT NULL AND epoch_s IS NOT NULL
), counts AS (
  SELECT item_id, (epoch_s // 300 - k) * 300 + 3600 AS we, count(*)::BIGINT AS cnt
  FROM behavior CROSS JOIN range(12) AS r(k)
  WHERE behavior = 'pv'
  GROUP BY 1, 2
), ranked AS (
  SELECT we, item_id, cnt,
         row_number() OVER (PARTITION BY we ORDER BY cnt DESC, item_id) AS row_num
  FROM counts
)
SELECT item_id, cnt, make_timestamp(we * 1000000) AS window_end, row_num::BIGINT AS row_num
FROM ranked WHERE row_num <= 5
