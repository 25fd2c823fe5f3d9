"""Jobs that backfill, repair and compact the output of the daily refresh."""
