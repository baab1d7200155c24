"""DuckDB reference queries for the rule-based jobs in :mod:`.predicting`."""

SEX_RULE_SUBMISSION = """
SELECT passenger_id, coalesce(sex = 'female', false)::INT AS survived FROM passengers_test"""

VALIDATE_SUBMISSION = """
WITH drafted AS (
    SELECT passenger_id, count(*) AS n_rows, count(*) FILTER (survived IN (0, 1)) AS n_sound
    FROM draft_submission WHERE passenger_id IS NOT NULL GROUP BY passenger_id
)
SELECT passenger_id, 'repeated' AS fault, n_rows FROM drafted WHERE n_rows > 1
UNION ALL
SELECT passenger_id, 'bad_label', n_rows FROM drafted WHERE n_sound < n_rows
UNION ALL
SELECT passenger_id, 'unknown', n_rows FROM drafted ANTI JOIN passengers_test USING (passenger_id)
UNION ALL
SELECT passenger_id, 'missing', 0 FROM passengers_test ANTI JOIN drafted USING (passenger_id)"""
