-- Settlement of each order from its first create and first pay by arrival.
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
