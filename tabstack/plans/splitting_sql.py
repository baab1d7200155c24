"""DuckDB reference queries for :mod:`.splitting`."""

CONTIGUOUS_FOLDS = """
SELECT passenger_id, row_number() OVER by_key - 1 AS row_position,
    (ntile(5) OVER by_key - 1)::INT AS fold
FROM passengers_train WINDOW by_key AS (ORDER BY passenger_id)"""

STRATIFIED_FOLDS = """
SELECT passenger_id, survived,
    (ntile(5) OVER (PARTITION BY survived ORDER BY passenger_id) - 1)::INT AS fold
FROM passengers_train WHERE survived IS NOT NULL"""
