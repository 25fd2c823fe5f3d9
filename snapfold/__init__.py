"""Merge a daily change journal into versioned current-state snapshots with Spark."""
