"""Probability, ranking and betting metrics for win predictions."""
