-- Valid order events; an empty transaction id becomes NULL.
SELECT seq, order_id, event_type, CASE WHEN tx_id <> '' THEN tx_id END AS tx_id,
       make_timestamp(epoch_s * 1000000) AS ts
FROM order_events
WHERE order_id IS NOT NULL AND event_type IS NOT NULL AND epoch_s IS NOT NULL
