"""DuckDB reference queries for the output of :mod:`.streams` after all input is processed."""

from tabstack.plans.ingestion_sql import WITH_PARSED_LINES
from tabstack.plans.shared_sql import survival_by_factors

STREAM_INGEST_MANIFESTS = f"""{WITH_PARSED_LINES}
SELECT dataset, file_name, count(*) AS n_lines, count(*) FILTER (outcome = 'skipped') AS n_skipped,
    count(*) FILTER (outcome NOT IN ('skipped', 'loaded')) AS n_malformed,
    count(*) FILTER (outcome = 'loaded') AS n_loaded
FROM judged GROUP BY dataset, file_name"""

STREAM_SURVIVAL_RATES = survival_by_factors("pclass", "sex", "family_size", "is_alone")

STREAM_DAILY_MISSING_COUNTS = """
SELECT make_timestamp(epoch_us(sent_at))::DATE AS sent_day, count(*) AS n_messages,
    count(*) FILTER (age IS NULL OR isnan(age)) AS n_missing_age,
    count(*) FILTER (fare IS NULL OR isnan(fare)) AS n_missing_fare,
    count(*) FILTER (fare = 0) AS n_zero_fare,
    count(*) FILTER (embarked IS NULL) AS n_missing_port
FROM (SELECT DISTINCT * FROM passenger_feed WHERE sent_at IS NOT NULL) GROUP BY sent_day"""
