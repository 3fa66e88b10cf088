"""Household power models: training, persistence, scoring and evaluation."""
