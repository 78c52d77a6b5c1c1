-- User ids that clash ignoring case or exceed 100 characters.
, ids AS (
  SELECT uid FROM txn_history WHERE uid IS NOT NULL
  UNION SELECT uid FROM decoded_messages WHERE reason IS NULL
  UNION SELECT uid FROM ltv_lookup
)
SELECT lower(uid) AS folded, 'case' AS reason, count(*) AS variants FROM ids GROUP BY lower(uid) HAVING count(*) > 1
UNION ALL
SELECT DISTINCT lower(uid), 'length', 1 FROM ids WHERE length(uid) > 100
