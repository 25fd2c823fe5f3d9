SELECT * FROM registers
QUALIFY row_number() OVER (PARTITION BY id ORDER BY journal_date DESC, seq DESC) = 1
