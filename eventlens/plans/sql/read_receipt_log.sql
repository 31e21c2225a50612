-- Valid receipts with a UTC event time.
SELECT seq, tx_id, pay_channel, make_timestamp(epoch_s * 1000000) AS ts
FROM receipts
WHERE tx_id IS NOT NULL AND tx_id <> '' AND epoch_s IS NOT NULL
