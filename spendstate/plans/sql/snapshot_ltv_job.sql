-- Final state of every user with an accepted message.
SELECT uid, total, cnt FROM current_state WHERE streamed
