"""Tier classifiers: training on prepared data, prediction and persistence."""
