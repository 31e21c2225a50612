-- Purchases credited to each ad: those whose user's latest click before was on it.
WITH acts AS (
  SELECT seq, user_id, item_id, category_id, behavior, make_timestamp(epoch_s * 1000000) AS ts
  FROM behavior_log
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND behavior IS NOT NULL AND epoch_s IS NOT NULL
), clicks AS (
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
  SELECT seq, user_id, ad_id, province, city, ts FROM numbered WHERE click_no <= 100
), credited AS (
  SELECT b.seq, b.user_id, arg_max(c.ad_id, {'ts': c.ts, 'seq': c.seq}) AS ad_id
  FROM acts b JOIN clicks c ON c.user_id = b.user_id AND c.ts <= b.ts WHERE b.behavior = 'buy' GROUP BY b.seq, b.user_id
), bought AS (
  SELECT ad_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers FROM credited GROUP BY ad_id
), clicked AS (
  SELECT ad_id, count(*) AS clicks, count(DISTINCT user_id) AS clickers FROM clicks GROUP BY ad_id
)
SELECT ad_id, clicks, clickers, coalesce(purchases, 0) AS purchases, coalesce(buyers, 0) AS buyers FROM clicked LEFT JOIN bought USING (ad_id)
