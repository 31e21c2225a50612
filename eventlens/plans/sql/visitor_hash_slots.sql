-- Bitmap slot of each viewing user: 61-multiplier hash in wrapping 32 bits, low 30 bits.
WITH behavior AS (
  SELECT seq, user_id, item_id, category_id, behavior, epoch_s,
         make_timestamp(epoch_s * 1000000) AS ts
  FROM behavior_log
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
    AND behavior IS NOT NULL AND epoch_s IS NOT NULL
)
SELECT user_id, (list_reduce(string_split(user_id::VARCHAR, ''), lambda h, c: (h * 61 + ascii(c)) % 4294967296, 0::BIGINT) & (1073741824 - 1))::BIGINT AS slot
FROM (SELECT DISTINCT user_id FROM behavior WHERE behavior = 'pv')
