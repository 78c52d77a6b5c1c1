-- The maintained table of users changed by the stream.
SELECT uid, total, cnt FROM current_state WHERE streamed
