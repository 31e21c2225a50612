-- Requests per URL in 10 min windows sliding by 5 s (120 windows per line).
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
SELECT make_timestamp((es // 5 - k) * 5 * 1000000) AS window_start,
       make_timestamp(((es // 5 - k) * 5 + 600) * 1000000) AS window_end,
       url, count(*)::BIGINT AS hits
FROM access CROSS JOIN range(120) AS r(k)
GROUP BY 1, 2, 3
