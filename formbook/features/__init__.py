"""Point-in-time model features built from stored entries and odds, plus feature quality reports."""
