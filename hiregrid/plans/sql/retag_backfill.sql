SELECT DISTINCT posting_id, skill FROM stored_hits
