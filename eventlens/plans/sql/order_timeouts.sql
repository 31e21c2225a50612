-- Creates with no later pay within 15 min, with the time the wait expired.
WITH orders AS (
  SELECT seq, order_id, event_type, CASE WHEN tx_id <> '' THEN tx_id END AS tx_id,
         epoch_s AS t, make_timestamp(epoch_s * 1000000) AS ts
  FROM order_events
  WHERE order_id IS NOT NULL AND event_type IS NOT NULL AND epoch_s IS NOT NULL
)
, cp AS (
  SELECT o.*, (
      SELECT arg_min(struct_pack(seq := p.seq, t := p.t, ts := p.ts), struct_pack(t := p.t, seq := p.seq))
      FROM orders p
      WHERE p.order_id = o.order_id AND p.event_type = 'pay' AND (p.t > o.t OR (p.t = o.t AND p.seq > o.seq))
    ) AS nxt
  FROM orders o WHERE o.event_type = 'create'
)
SELECT order_id, seq AS create_seq, ts AS create_ts, ts + INTERVAL 900 SECOND AS timeout_ts
FROM cp WHERE nxt IS NULL OR nxt.t >= t + 900
