-- Users per category who viewed, then carted or liked, then bought, in that order.
WITH acts AS (
  SELECT seq, user_id, item_id, category_id, behavior, make_timestamp(epoch_s * 1000000) AS ts
  FROM behavior_log
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND behavior IS NOT NULL AND epoch_s IS NOT NULL
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, category_id ORDER BY ts, seq) AS i FROM acts
), viewed AS (
  SELECT user_id, category_id, min(i) AS i FROM placed WHERE behavior = 'pv' GROUP BY user_id, category_id
), liked AS (
  SELECT user_id, category_id, min(p.i) AS i FROM placed p JOIN viewed v USING (user_id, category_id)
  WHERE behavior IN ('cart', 'fav') AND p.i > v.i GROUP BY user_id, category_id
), bought AS (
  SELECT DISTINCT user_id, category_id FROM placed p JOIN liked l USING (user_id, category_id) WHERE behavior = 'buy' AND p.i > l.i
)
SELECT category_id, count(*) AS viewers,
       count(*) FILTER (WHERE (user_id, category_id) IN (SELECT (user_id, category_id) FROM liked)) AS interested,
       count(*) FILTER (WHERE (user_id, category_id) IN (SELECT (user_id, category_id) FROM bought)) AS buyers
FROM viewed GROUP BY category_id
