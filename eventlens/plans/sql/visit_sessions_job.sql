-- Visits of each user, separated by more than 30 idle minutes.
WITH acts AS (
  SELECT seq, user_id, item_id, category_id, behavior, make_timestamp(epoch_s * 1000000) AS ts
  FROM behavior_log
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND behavior IS NOT NULL AND epoch_s IS NOT NULL
), gaps AS (
  SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) AS idle FROM acts
), numbered AS (
  SELECT *, count(*) FILTER (WHERE idle IS NULL OR idle > INTERVAL 30 MINUTE) OVER (PARTITION BY user_id ORDER BY ts, seq) AS visit
  FROM gaps
)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS actions, count(*) FILTER (WHERE behavior = 'pv') AS views,
       count(DISTINCT item_id) AS items, bool_or(behavior = 'buy') AS bought
FROM numbered GROUP BY user_id, visit
