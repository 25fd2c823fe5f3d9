"""The stores that jobs read and write: journal, dimension, snapshots and batch tables."""
