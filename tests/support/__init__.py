"""Test helpers: synthetic data, single-machine reference implementations, and assertions."""
