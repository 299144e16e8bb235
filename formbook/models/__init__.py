"""Preprocessing and models for estimating each runner's win probability."""
