"""Prediction, segmentation and explanation models trained on the logs."""
