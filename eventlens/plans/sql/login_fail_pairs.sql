-- Neighbouring events of a user in (ts, seq) order that are both failures less than 2 s apart.
WITH logins AS (
  SELECT seq, user_id, ip, event_type, epoch_s AS t, make_timestamp(epoch_s * 1000000) AS ts
  FROM login_events
  WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND epoch_s IS NOT NULL
)
, linked AS (
  SELECT *, lag(seq) OVER w AS p_seq, lag(ts) OVER w AS p_ts, lag(t) OVER w AS p_t,
         lag(event_type) OVER w AS p_type
  FROM logins WINDOW w AS (PARTITION BY user_id ORDER BY t, seq)
)
SELECT user_id, p_seq AS first_seq, seq AS second_seq, p_ts AS first_fail_ts, ts AS second_fail_ts
FROM linked
WHERE event_type = 'fail' AND p_type = 'fail' AND t - p_t < 2
