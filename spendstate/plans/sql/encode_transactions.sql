-- Each accepted delivery re-encoded as compact JSON in declared field order.
SELECT message_id, CAST(to_json(struct_pack(uid := uid, item := item, price := price,
       transaction_id := transaction_id, transaction_ts := transaction_ts)) AS VARCHAR) AS value
FROM decoded_messages WHERE reason IS NULL
