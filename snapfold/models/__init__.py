"""Prediction, segmentation and forecasting models trained on the journal and the snapshots."""
