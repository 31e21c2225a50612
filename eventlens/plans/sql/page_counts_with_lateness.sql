-- Every count of a windowed URL counter replayed in arrival order: on-time result, then each revision.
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
, lines AS (
  SELECT *, max(epoch_us(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM access
), win AS (
  SELECT seq, url, m, (es // 5 - k) * 5 + 600 AS we
  FROM lines CROSS JOIN range(120) AS r(k)
), cls AS (
  SELECT *, CASE
      WHEN m IS NULL OR m - 1000000 < we * 1000000 - 1000 THEN 'on_time'
      WHEN m - 1000000 < we * 1000000 - 1000 + 60000000 THEN 'revision'
      ELSE 'ignored' END AS c
  FROM win
)
, on_counts AS (
  SELECT url, we, count(*)::BIGINT AS on_time FROM cls WHERE c = 'on_time' GROUP BY url, we
), rev AS (
  SELECT url, we, row_number() OVER (PARTITION BY url, we ORDER BY seq) AS k
  FROM cls WHERE c = 'revision'
)
SELECT make_timestamp(we * 1000000) AS window_end, url, 0 AS revision, on_time AS hits FROM on_counts
UNION ALL
SELECT make_timestamp(we * 1000000), url, k::INTEGER, (coalesce(on_time, 0) + k)::BIGINT
FROM rev LEFT JOIN on_counts USING (url, we)
