-- The comma-separated message value of each valid behaviour row.
SELECT seq, user_id::VARCHAR || ',' || item_id::VARCHAR || ',' || category_id::VARCHAR || ',' || behavior
            || ',' || epoch_s::VARCHAR AS value
FROM behavior_log
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
  AND behavior IS NOT NULL AND epoch_s IS NOT NULL
