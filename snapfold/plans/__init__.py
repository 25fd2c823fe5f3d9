"""Batch jobs that write plan lists, daily journal partitions and snapshot versions."""
