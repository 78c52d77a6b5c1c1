-- The 100 users with the highest lifetime spend (totals compared to 1e-6, ties by uid).
SELECT row_number() OVER (ORDER BY round(total, 6) DESC, uid ASC) AS rank, uid, total, cnt
FROM current_state ORDER BY round(total, 6) DESC, uid ASC LIMIT 100
