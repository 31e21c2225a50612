-- Ranking rows added (is_add) and removed between the log before the middle arrival offset and the whole log.
WITH behavior AS (
  SELECT seq, user_id, item_id, category_id, behavior, epoch_s
  FROM behavior_log
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
    AND behavior IS NOT NULL AND epoch_s IS NOT NULL
), cut AS (
  SELECT floor((min(seq) + max(seq)) / 2) AS cut_seq FROM behavior_log
), after_counts AS (
  SELECT item_id, (epoch_s // 300 - k) * 300 + 3600 AS we, count(*)::BIGINT AS view_count
  FROM behavior CROSS JOIN range(12) AS r(k)
  WHERE behavior = 'pv'
  GROUP BY 1, 2
), before_counts AS (
  SELECT item_id, (epoch_s // 300 - k) * 300 + 3600 AS we, count(*)::BIGINT AS view_count
  FROM behavior CROSS JOIN range(12) AS r(k)
  WHERE behavior = 'pv' AND seq < (SELECT cut_seq FROM cut)
  GROUP BY 1, 2
), after_rank AS (
  SELECT * FROM (
    SELECT we, row_number() OVER (PARTITION BY we ORDER BY view_count DESC, item_id) AS rank,
           item_id, view_count FROM after_counts) WHERE rank <= 5
), before_rank AS (
  SELECT * FROM (
    SELECT we, row_number() OVER (PARTITION BY we ORDER BY view_count DESC, item_id) AS rank,
           item_id, view_count FROM before_counts) WHERE rank <= 5
), changes AS (
  SELECT true AS is_add, * FROM (SELECT * FROM after_rank EXCEPT ALL SELECT * FROM before_rank)
  UNION ALL
  SELECT false AS is_add, * FROM (SELECT * FROM before_rank EXCEPT ALL SELECT * FROM after_rank)
)
SELECT is_add, make_timestamp(we * 1000000) AS window_end, rank::INTEGER AS rank, item_id, view_count
FROM changes
