-- Key figures of every UTC day, each counted from the rows of its own result.
WITH visits AS (
  WITH behavior AS (
    SELECT seq, user_id, item_id, category_id, behavior, epoch_s,
           make_timestamp(epoch_s * 1000000) AS ts
    FROM behavior_log
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
      AND behavior IS NOT NULL AND epoch_s IS NOT NULL
  )
  SELECT ts::DATE AS view_day, count(DISTINCT user_id)::BIGINT AS visitors, count(*)::BIGINT AS views
  FROM behavior WHERE behavior = 'pv' GROUP BY 1
), access AS (
  WITH parts AS (
    SELECT seq, string_split(line, ' ') AS f FROM access_log
  ), fields AS (
    SELECT seq, len(f) AS n, f[1] AS ip, f[2] AS user_id, f[4] AS t, f[6] AS method, f[7] AS url
    FROM parts
  ), timed AS (
    SELECT *, CASE
        WHEN regexp_full_match(t, '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
          THEN try_strptime(t, '%d/%m/%Y:%H:%M:%S')
        WHEN regexp_full_match(t, '[0-9]{2}/[0-9]{2}/[0-9]{2}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
          THEN try_strptime(substr(t, 1, 6) || '20' || substr(t, 7), '%d/%m/%Y:%H:%M:%S')
      END AS ts
    FROM fields
  ), access AS (
    SELECT seq, ip, user_id, ts::TIMESTAMP AS ts, method, url, epoch(ts)::BIGINT AS es
    FROM timed
    WHERE n >= 7 AND ip <> '' AND method <> '' AND url <> '' AND ts IS NOT NULL
  )
  SELECT seq, ip, user_id, ts, method, url FROM access
), market AS (
  WITH market AS (
    SELECT seq, user_id, behavior, channel, epoch_ms, make_timestamp(epoch_ms * 1000) AS ts
    FROM market_events
    WHERE user_id IS NOT NULL AND behavior IS NOT NULL AND channel IS NOT NULL AND epoch_ms IS NOT NULL
  )
  SELECT seq, user_id, behavior, channel, ts FROM market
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
), warnings AS (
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
), bursts AS (
  WITH RECURSIVE logins AS (
    SELECT seq, user_id, ip, event_type, epoch_s AS t, make_timestamp(epoch_s * 1000000) AS ts
    FROM login_events
    WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND epoch_s IS NOT NULL
  )
  , linked AS (
    SELECT *, event_type = 'fail' AS is_fail,
           lag(t) OVER w AS p_t, coalesce(lag(event_type) OVER w = 'fail', false) AS p_fail,
           lag(seq) OVER w AS p_seq,
           lead(t) OVER w AS n_t, lead(event_type) OVER w = 'fail' AS n_fail, lead(seq) OVER w AS n_seq
    FROM logins WINDOW w AS (PARTITION BY user_id ORDER BY t, seq)
  ), fails AS (
    SELECT *, CASE WHEN p_seq IS NULL OR NOT p_fail OR t - p_t > 2 THEN 1 ELSE 0 END AS starts
    FROM linked WHERE is_fail
  ), runs AS (
    SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY t, seq) AS run_id,
           row_number() OVER (PARTITION BY user_id ORDER BY t, seq) AS pos
    FROM fails
  ), numbered AS (
    SELECT *, pos - min(pos) OVER (PARTITION BY user_id, run_id) + 1 AS i FROM runs
  ), nx AS (
    SELECT a.user_id, a.run_id, a.i, min(b.i) AS nxt
    FROM numbered a LEFT JOIN numbered b
      ON a.user_id = b.user_id AND a.run_id = b.run_id AND b.t > a.t + 2
    GROUP BY a.user_id, a.run_id, a.i
  ), anchors AS (
    SELECT user_id, run_id, 1 AS i FROM numbered WHERE i = 1
    UNION ALL
    SELECT n.user_id, n.run_id, n.nxt FROM anchors a
    JOIN nx n ON n.user_id = a.user_id AND n.run_id = a.run_id AND n.i = a.i
    WHERE n.nxt IS NOT NULL
  ), run_end AS (
    SELECT user_id, run_id, arg_max(n_t, i) AS after_t, arg_max(n_fail, i) AS after_fail,
           arg_max(n_seq, i) AS after_seq
    FROM numbered GROUP BY user_id, run_id
  ), bursts AS (
    SELECT a.user_id, a.run_id, a.i, n.nxt, an.seq AS first_seq, an.ts AS first_fail_ts, an.t AS a_t,
           max(m.ts) AS last_fail_ts, count(*) AS fail_count
    FROM anchors a
    JOIN nx n ON n.user_id = a.user_id AND n.run_id = a.run_id AND n.i = a.i
    JOIN numbered an ON an.user_id = a.user_id AND an.run_id = a.run_id AND an.i = a.i
    JOIN numbered m ON m.user_id = a.user_id AND m.run_id = a.run_id AND m.i >= a.i
                   AND (n.nxt IS NULL OR m.i < n.nxt)
    GROUP BY ALL
  )
  SELECT b.user_id, b.first_seq, b.first_fail_ts, b.last_fail_ts, b.fail_count::BIGINT AS fail_count
  FROM bursts b JOIN run_end e ON e.user_id = b.user_id AND e.run_id = b.run_id
  WHERE b.fail_count >= 2
    AND NOT (b.nxt IS NULL AND e.after_seq IS NOT NULL AND NOT e.after_fail AND e.after_t <= b.a_t + 2)
), status AS (
  WITH orders AS (
    SELECT seq, order_id, event_type, CASE WHEN tx_id <> '' THEN tx_id END AS tx_id,
           epoch_s AS t, make_timestamp(epoch_s * 1000000) AS ts
    FROM order_events
    WHERE order_id IS NOT NULL AND event_type IS NOT NULL AND epoch_s IS NOT NULL
  )
  , firsts AS (
    SELECT order_id,
           arg_min(struct_pack(seq := seq, t := t, ts := ts, tx_id := tx_id), seq) FILTER (WHERE event_type = 'create') AS c,
           arg_min(struct_pack(seq := seq, t := t, ts := ts, tx_id := tx_id), seq) FILTER (WHERE event_type = 'pay') AS p
    FROM orders WHERE event_type IN ('create', 'pay') GROUP BY order_id
  ), status AS (
    SELECT order_id, CASE
        WHEN p IS NULL THEN 'timed_out'
        WHEN c IS NULL THEN 'orphan_payment'
        WHEN p.seq < c.seq THEN 'paid_before_create'
        WHEN p.t >= c.t + 900 THEN 'paid_late'
        ELSE 'paid' END AS status,
      c.ts AS create_ts, p.ts AS pay_ts, p.seq AS pay_seq, p.tx_id AS tx_id
    FROM firsts
  )
  SELECT order_id, status, create_ts, pay_ts FROM status
), matched AS (
  WITH orders AS (
    SELECT seq, order_id, event_type, CASE WHEN tx_id <> '' THEN tx_id END AS tx_id,
           epoch_s AS t, make_timestamp(epoch_s * 1000000) AS ts
    FROM order_events
    WHERE order_id IS NOT NULL AND event_type IS NOT NULL AND epoch_s IS NOT NULL
  )
  , pays AS (SELECT * FROM orders WHERE tx_id IS NOT NULL),
  recs AS (
    SELECT seq, tx_id, pay_channel, epoch_s AS t, make_timestamp(epoch_s * 1000000) AS ts
    FROM receipts WHERE tx_id IS NOT NULL AND tx_id <> '' AND epoch_s IS NOT NULL
  ), fp AS (
    SELECT tx_id, arg_min(struct_pack(seq := seq, t := t, ts := ts, order_id := order_id, event_type := event_type),
                          struct_pack(t := t, seq := seq)) AS p
    FROM pays GROUP BY tx_id
  ), fr AS (
    SELECT tx_id, arg_min(struct_pack(seq := seq, t := t, ts := ts, pay_channel := pay_channel),
                          struct_pack(t := t, seq := seq)) AS r
    FROM recs GROUP BY tx_id
  ), both_sides AS (
    SELECT coalesce(fp.tx_id, fr.tx_id) AS tx_id, p, r,
           coalesce(p IS NOT NULL AND r IS NOT NULL AND r.t BETWEEN p.t - 3 AND p.t + 5, false) AS ok
    FROM fp FULL OUTER JOIN fr ON fp.tx_id = fr.tx_id
  ), outcome AS (
    SELECT tx_id, 'matched' AS status, p.seq AS pay_seq, p.ts AS pay_ts, r.seq AS receipt_seq, r.ts AS receipt_ts,
           p.order_id AS order_id, p.event_type AS event_type, r.pay_channel AS pay_channel
    FROM both_sides WHERE ok
    UNION ALL
    SELECT tx_id, 'unmatched_pay', p.seq, p.ts, NULL, NULL, p.order_id, p.event_type, NULL
    FROM both_sides WHERE p IS NOT NULL AND NOT ok
    UNION ALL
    SELECT tx_id, 'unmatched_receipt', NULL, NULL, r.seq, r.ts, NULL, NULL, r.pay_channel
    FROM both_sides WHERE r IS NOT NULL AND NOT ok
    UNION ALL
    SELECT tx_id, 'duplicate', seq, ts, NULL, NULL, order_id, event_type, NULL
    FROM pays WHERE seq NOT IN (SELECT p.seq FROM fp)
    UNION ALL
    SELECT tx_id, 'duplicate', NULL, NULL, seq, ts, NULL, NULL, pay_channel
    FROM recs WHERE seq NOT IN (SELECT r.seq FROM fr)
  )
  SELECT tx_id, status, pay_seq, pay_ts, receipt_seq, receipt_ts FROM outcome
), figures AS (
  SELECT view_day AS report_day, 'page_views' AS figure, views AS n FROM visits
  UNION ALL SELECT view_day, 'visitors', visitors FROM visits
  UNION ALL SELECT ts::DATE, 'requests', 1 FROM access
  UNION ALL SELECT ts::DATE, 'installs', 1 FROM market WHERE behavior = 'INSTALL'
  UNION ALL SELECT ts::DATE, 'ad_clicks', 1 FROM clicks
  UNION ALL SELECT click_day, 'blacklisted', 1 FROM warnings
  UNION ALL SELECT first_fail_ts::DATE, 'login_alerts', 1 FROM bursts
  UNION ALL SELECT create_ts::DATE, 'orders_created', 1 FROM status WHERE create_ts IS NOT NULL
  UNION ALL SELECT create_ts::DATE, 'orders_paid', 1 FROM status WHERE create_ts IS NOT NULL AND status = 'paid'
  UNION ALL SELECT create_ts::DATE, 'orders_timed_out', 1 FROM status WHERE create_ts IS NOT NULL AND status = 'timed_out'
  UNION ALL SELECT pay_ts::DATE, 'payments_unconfirmed', 1 FROM matched WHERE status = 'unmatched_pay'
)
SELECT report_day, coalesce(sum(n) FILTER (WHERE figure = 'page_views'), 0)::BIGINT AS page_views,
       coalesce(sum(n) FILTER (WHERE figure = 'visitors'), 0)::BIGINT AS visitors,
       coalesce(sum(n) FILTER (WHERE figure = 'requests'), 0)::BIGINT AS requests,
       coalesce(sum(n) FILTER (WHERE figure = 'installs'), 0)::BIGINT AS installs,
       coalesce(sum(n) FILTER (WHERE figure = 'ad_clicks'), 0)::BIGINT AS ad_clicks,
       coalesce(sum(n) FILTER (WHERE figure = 'blacklisted'), 0)::BIGINT AS blacklisted,
       coalesce(sum(n) FILTER (WHERE figure = 'login_alerts'), 0)::BIGINT AS login_alerts,
       coalesce(sum(n) FILTER (WHERE figure = 'orders_created'), 0)::BIGINT AS orders_created,
       coalesce(sum(n) FILTER (WHERE figure = 'orders_paid'), 0)::BIGINT AS orders_paid,
       coalesce(sum(n) FILTER (WHERE figure = 'orders_timed_out'), 0)::BIGINT AS orders_timed_out,
       coalesce(sum(n) FILTER (WHERE figure = 'payments_unconfirmed'), 0)::BIGINT AS payments_unconfirmed
FROM figures WHERE n > 0 GROUP BY report_day
