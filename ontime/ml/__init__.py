"""Delay models: examples, features, training, tuning and evaluation."""
