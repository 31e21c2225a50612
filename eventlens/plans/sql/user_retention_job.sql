-- How many users of each first day were active on each later day.
WITH acts AS (
  SELECT seq, user_id, item_id, category_id, behavior, make_timestamp(epoch_s * 1000000) AS ts
  FROM behavior_log
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND behavior IS NOT NULL AND epoch_s IS NOT NULL
), days AS (
  SELECT DISTINCT user_id, ts::DATE AS active_day FROM acts
), firsts AS (
  SELECT user_id, active_day, min(active_day) OVER (PARTITION BY user_id) AS first_day FROM days
)
SELECT first_day, active_day, (SELECT count(DISTINCT user_id) FROM firsts g WHERE g.first_day = f.first_day) AS users, count(*) AS active_users
FROM firsts f GROUP BY first_day, active_day
