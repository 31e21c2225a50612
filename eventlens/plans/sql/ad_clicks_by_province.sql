-- Capped clicks per province in 1 h windows sliding by 5 s.
WITH clicks AS (
  SELECT seq, user_id, ad_id, province, city, epoch_s, make_timestamp(epoch_s * 1000000) AS ts
  FROM ad_clicks
  WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND province IS NOT NULL AND epoch_s IS NOT NULL
), numbered AS (
  SELECT *, ts::DATE AS click_day,
         row_number() OVER (PARTITION BY user_id, ad_id, ts::DATE ORDER BY epoch_s, seq) AS click_no,
         count(*) OVER (PARTITION BY user_id, ad_id, ts::DATE) AS day_clicks
  FROM clicks
)
SELECT make_timestamp((epoch_s // 5 - k) * 5 * 1000000) AS window_start,
       make_timestamp(((epoch_s // 5 - k) * 5 + 3600) * 1000000) AS window_end,
       province, count(*)::BIGINT AS clicks
FROM numbered CROSS JOIN range(720) AS r(k)
WHERE click_no <= 100
GROUP BY 1, 2, 3
