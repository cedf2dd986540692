"""Fault classifiers: features, splits, training with MLlib, metrics, run tracking and scoring."""
