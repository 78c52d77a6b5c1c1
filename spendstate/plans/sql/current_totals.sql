-- Each user's latest spend and count.
SELECT uid, total, cnt FROM current_state
