"""Column expressions. Nothing here reads, writes or starts a job."""
