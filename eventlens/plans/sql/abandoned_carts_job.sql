-- Items put in the cart and not bought since.
WITH acts AS (
  SELECT seq, user_id, item_id, category_id, behavior, make_timestamp(epoch_s * 1000000) AS ts
  FROM behavior_log
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND behavior IS NOT NULL AND epoch_s IS NOT NULL
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts, seq) AS i FROM acts
), carts AS (
  SELECT user_id, item_id, max(i) AS i, max(ts) AS carted_at FROM placed WHERE behavior = 'cart' GROUP BY user_id, item_id
)
SELECT c.user_id, c.item_id, carted_at, count(*) FILTER (WHERE p.behavior = 'pv') AS later_views
FROM carts c LEFT JOIN placed p ON p.user_id = c.user_id AND p.item_id = c.item_id AND p.i > c.i
GROUP BY c.user_id, c.item_id, carted_at
HAVING count(*) FILTER (WHERE p.behavior = 'buy') = 0
