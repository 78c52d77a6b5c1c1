-- Archive rows with a user id.
SELECT * FROM txn_history WHERE uid IS NOT NULL
