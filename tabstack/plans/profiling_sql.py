"""DuckDB reference queries for :mod:`.profiling`."""

from tabstack.plans.shared_sql import WITH_PASSENGERS

_COLUMN_TYPES = {
    "passenger_id": "bigint",
    "survived": "int",
    "pclass": "int",
    "full_name": "string",
    "sex": "string",
    "age": "double",
    "sibsp": "int",
    "parch": "int",
    "ticket": "string",
    "fare": "double",
    "cabin": "string",
    "embarked": "string",
}
_EVERY_DATASET = (
    "(VALUES ('train'), ('test')) names(dataset) LEFT JOIN passengers USING (dataset)"
)

TABLE_PROFILE = WITH_PASSENGERS + "\nUNION ALL".join(
    f"""
SELECT dataset, '{column}' AS column_name, '{column_type}' AS column_type,
    count(passenger_id) AS n_rows, count({column}) AS n_present, n_rows - n_present AS n_missing
FROM {_EVERY_DATASET} WHERE dataset = 'train' OR '{column}' <> 'survived' GROUP BY dataset"""
    for column, column_type in _COLUMN_TYPES.items()
)

NUMERIC_SUMMARY = WITH_PASSENGERS + "\nUNION ALL".join(
    f"""
SELECT dataset, '{column}' AS column_name, count({column}) AS n_present,
    avg({column}) AS mean_value, stddev_samp({column}) AS std_value,
    median({column}::DOUBLE) AS median_value,
    min({column})::DOUBLE AS min_value, max({column})::DOUBLE AS max_value
FROM {_EVERY_DATASET} GROUP BY dataset"""
    for column in ("pclass", "age", "sibsp", "parch", "fare")
)

PREVIEW_PASSENGERS = f"""{WITH_PASSENGERS}
SELECT dataset,
    (row_number() OVER (PARTITION BY dataset ORDER BY passenger_id) - 1)::INT AS row_position,
    * EXCLUDE (dataset)
FROM stacked QUALIFY row_position < 3"""

LOCATE_MISSING_VALUES = WITH_PASSENGERS + "\nUNION ALL".join(f"""
SELECT dataset, passenger_id, '{column}' AS column_name, pclass
FROM passengers WHERE {column} IS NULL""" for column in ("embarked", "age", "fare"))

LOCATE_ZERO_FARES = f"""{WITH_PASSENGERS}
SELECT dataset, passenger_id, pclass, count(*) OVER (PARTITION BY dataset) AS n_zero
FROM passengers WHERE fare = 0"""

GATHER_LISTED_PASSENGERS = f"""{WITH_PASSENGERS}
SELECT passenger_id, pclass, full_name, fare, embarked, count(*) AS n_listed
FROM train JOIN review_list USING (passenger_id) GROUP BY ALL"""

EXCLUDE_LISTED_PASSENGERS = f"""{WITH_PASSENGERS}
SELECT passenger_id, survived, pclass, fare FROM train ANTI JOIN review_list USING (passenger_id)"""

VALIDATE_PASSENGERS = f"""{WITH_PASSENGERS}
SELECT dataset, passenger_id, 'sex' AS column_name, sex AS bad_value
FROM passengers WHERE sex_code IS NULL
UNION ALL SELECT dataset, passenger_id, 'embarked', embarked FROM passengers WHERE port_code IS NULL
UNION ALL SELECT dataset, passenger_id, 'pclass', NULL FROM passengers WHERE pclass IS NULL
UNION ALL SELECT dataset, passenger_id, 'survived', NULL FROM train WHERE survived IS NULL"""
