-- payloads: archive
-- Per-user totals rebuilt from the archived raw payloads, no seed.
SELECT uid, sum(price) AS total, count(*) AS cnt FROM accepted_messages GROUP BY uid
