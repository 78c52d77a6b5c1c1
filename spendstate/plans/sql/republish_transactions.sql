-- Each accepted message id republished once as compact JSON, without its state.
SELECT CAST(to_json(struct_pack(uid := uid, item := item, price := price,
       transaction_id := transaction_id, transaction_ts := transaction_ts)) AS VARCHAR) AS value
FROM accepted_messages
