-- Transaction ids delivered under more than one message id.
SELECT d.transaction_id, d.messages, d.transaction_id IN (SELECT transaction_id FROM txn_history WHERE transaction_id IS NOT NULL) AS in_archive
FROM (SELECT transaction_id, count(DISTINCT message_id) AS messages FROM decoded_messages
      WHERE reason IS NULL AND transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(DISTINCT message_id) > 1) d
