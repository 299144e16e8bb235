"""DuckDB SQL equivalent of the track dimension query.

SQL cannot read archives, so the tests parse those in Python.
"""

USA_TRACK_DIMENSION = """
SELECT upper(track_code) AS track_code, track_name, state_code
FROM track_codes
WHERE country = 'USA' AND track_code IS NOT NULL
QUALIFY sheet_row = max(sheet_row) OVER (PARTITION BY upper(track_code))
"""
