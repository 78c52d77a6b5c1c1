-- Raw payloads of every delivery, as published.
SELECT value FROM txn_messages
