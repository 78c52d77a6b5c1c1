-- Raw payloads of every delivery.
SELECT value FROM txn_messages
