"""Demand models: features, training, scoring and evaluation."""
