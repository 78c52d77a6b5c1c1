-- Per-user archive spend rounded to cents and count of ids, null ids grouped.
SELECT uid, round(sum(price), 2) AS total, count(uid) AS n FROM txn_history GROUP BY uid
