"""Readers for source data (ZIP archives, XML, flat tables) and storage for results."""
