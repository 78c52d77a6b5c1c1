-- Final state after a stop and restart equals one uninterrupted run.
SELECT uid, total, cnt FROM current_state WHERE streamed
