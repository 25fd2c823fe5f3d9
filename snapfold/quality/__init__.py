"""Data quality checks for records that a refresh would drop, mask or process incorrectly."""
