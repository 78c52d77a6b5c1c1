-- The archive as stored.
SELECT * FROM txn_history
