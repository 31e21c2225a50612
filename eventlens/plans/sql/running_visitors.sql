-- After each view, distinct slots so far in its hour in (ts, seq) order.
WITH behavior AS (
  SELECT seq, user_id, item_id, category_id, behavior, epoch_s,
         make_timestamp(epoch_s * 1000000) AS ts
  FROM behavior_log
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
    AND behavior IS NOT NULL AND epoch_s IS NOT NULL
)
, v AS (
  SELECT seq, user_id, epoch_s, (epoch_s // 3600 + 1) * 3600 AS we, list_reduce(string_split(user_id::VARCHAR, ''), lambda h, c: (h * 61 + ascii(c)) % 4294967296, 0::BIGINT) & (1073741824 - 1) AS slot
  FROM behavior WHERE behavior = 'pv'
), flagged AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY we, slot ORDER BY epoch_s, seq) = 1 THEN 1 ELSE 0 END AS is_new
  FROM v
)
SELECT seq, make_timestamp(we * 1000000) AS window_end, user_id,
       sum(is_new) OVER (PARTITION BY we ORDER BY epoch_s, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
         AS visitor_slots_so_far
FROM flagged
