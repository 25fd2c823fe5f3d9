SELECT DISTINCT * EXCLUDE (seq, landed_at) FROM registers
