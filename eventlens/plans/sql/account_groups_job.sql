-- Users linked by shared login addresses, directly or over others.
WITH RECURSIVE logins AS (
  SELECT seq, user_id, ip, event_type, make_timestamp(epoch_s * 1000000) AS ts
  FROM login_events WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND epoch_s IS NOT NULL
), seen AS (
  SELECT DISTINCT user_id, ip FROM logins WHERE ip <> ''
), links AS (
  SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM seen a JOIN seen b USING (ip)
), reached AS (
  SELECT DISTINCT user_id AS a, user_id AS b FROM logins
  UNION
  SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
)
SELECT a AS user_id, min(b) AS group_id, count(*) AS group_users FROM reached GROUP BY a
