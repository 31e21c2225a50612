-- One warning per user, ad and day over 100 clicks, at click 101.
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
SELECT user_id, ad_id, click_day, seq AS warn_seq, ts AS warned_at, day_clicks::BIGINT AS day_clicks
FROM numbered WHERE click_no = 101
