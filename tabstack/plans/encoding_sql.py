"""DuckDB SQL equivalents of the queries in :mod:`.encoding`."""

from tabstack.plans.shared_sql import (
    AGE_INTERVAL_EDGES,
    MOST_FREQUENT_PORT,
    FILLED_FARE,
    WITH_FILLED_AGES,
    WITH_GROUP_MEDIANS,
    WITH_PASSENGERS,
    age_band,
    bin_index,
    fare_band,
    quartile_edges,
)

PREPARE_FEATURES = f"""{WITH_FILLED_AGES}
SELECT dataset, passenger_id, survived, pclass, sex_code, {age_band("filled_age")} AS age_band,
    {fare_band(FILLED_FARE)} AS fare_band, port_code, is_alone, title_code,
    age IS NULL AS age_filled
FROM aged WHERE is_accepted"""

PREPARE_FEATURES_FITTED = f"""{WITH_GROUP_MEDIANS}, repaired AS (
    SELECT *, if(fare = 0, coalesce(class_fare, 0), {FILLED_FARE}) AS repaired_fare
    FROM with_medians
), fitted AS (
    SELECT {quartile_edges("repaired_fare")} AS edges FROM repaired WHERE dataset = 'train'
)
SELECT dataset, passenger_id, survived, pclass, sex_code,
    {age_band("coalesce(age, group_age, overall_age)")} AS age_band,
    {bin_index("repaired_fare", 4)} AS fare_band,
    CASE coalesce(embarked, {MOST_FREQUENT_PORT}) WHEN 'S' THEN 0 WHEN 'Q' THEN 1 WHEN 'C' THEN 2 END
        AS port_code,
    is_alone, title_code
FROM repaired, fitted WHERE is_accepted"""

ASSEMBLE_FEATURE_VECTORS = f"""
SELECT dataset, passenger_id,
    [pclass, sex_code, age_band, fare_band, port_code, is_alone, title_code]::DOUBLE[] AS features,
    survived::DOUBLE AS label_value, age_filled
FROM ({PREPARE_FEATURES})"""

FAMILY_FEATURES = f"""{WITH_PASSENGERS}
SELECT dataset, passenger_id, family_size, is_alone FROM passengers"""

EXTRACT_TITLES = f"""{WITH_PASSENGERS}
SELECT dataset, passenger_id, raw_title, title, title_code FROM passengers"""

APPLY_NAME_FUNCTION = f"""{WITH_PASSENGERS}
SELECT dataset, passenger_id, raw_title AS derived_value FROM passengers"""

APPLY_FIXED_BANDS = f"""{WITH_PASSENGERS}
SELECT dataset, passenger_id, {fare_band("fare")} AS fare_band, {age_band("age")} AS age_band
FROM passengers"""

APPLY_FITTED_BINS = f"""{WITH_PASSENGERS}, by_fare AS (
    SELECT dataset, passenger_id, age,
        CASE WHEN list_unique(edges) = 5 THEN {bin_index("fare", 4)} END AS fare_bin
    FROM passengers, (SELECT {quartile_edges("train.fare")} AS edges FROM train)
)
SELECT dataset, passenger_id, fare_bin, {bin_index("trunc(age)", 5)} AS age_bin
FROM by_fare, {AGE_INTERVAL_EDGES}"""

ENCODE_WITH_CODEBOOK = f"""{WITH_PASSENGERS}, coded AS (
    SELECT dataset, passenger_id,
        (SELECT min(category_code) FROM category_codes WHERE feature = 'sex' AND raw_value = sex)
            AS sex_code,
        (SELECT coalesce(min(category_code), 0) FROM category_codes
            WHERE feature = 'title' AND raw_value = raw_title) AS title_code,
        (SELECT min(category_code) FROM category_codes
            WHERE feature = 'embarked' AND raw_value = coalesce(embarked, 'C')) AS port_code
    FROM passengers
)
SELECT *, port_code IS NULL AS refused FROM coded"""
