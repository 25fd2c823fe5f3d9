"""History that current-state snapshots overwrite: change feeds, SCD2 periods and restatements."""
