"""DuckDB SQL equivalents of the queries in :mod:`.exploration`."""

from itertools import combinations

from tabstack.plans.shared_sql import (
    AGE_INTERVAL_EDGES,
    FILLED_FARE,
    RATE_COLUMNS,
    WITH_FILLED_AGES,
    WITH_PASSENGERS,
    age_band,
    bin_index,
    fare_band,
    quartile_edges,
    survival_by_factors,
)

_BIN_COLUMNS = (
    "i::INT AS bin_index, edges[i + 1] AS lower_edge, edges[i + 2] AS upper_edge"
)

SURVIVAL_RATE_REPORT = survival_by_factors(
    "pclass", "sex", "sibsp", "parch", "family_size", "is_alone", "title"
)

SURVIVAL_BY_FARE_QUARTILE = f"""{WITH_PASSENGERS}, fares AS (
    SELECT 'raw' AS stage, fare, survived FROM train
    UNION ALL SELECT 'filled', {FILLED_FARE}, survived FROM train
), fitted AS (
    SELECT stage, {quartile_edges("fare")} AS edges
    FROM fares GROUP BY stage HAVING list_unique(edges) = 5
), binned AS (
    SELECT stage, {bin_index("fare", 4)} AS i, fare, survived FROM fares JOIN fitted USING (stage)
)
SELECT stage, {_BIN_COLUMNS}, count(fare) AS n_passengers, avg(survived) AS survival_rate
FROM (SELECT *, unnest(range(4)) AS i FROM fitted) LEFT JOIN binned USING (stage, i) GROUP BY ALL"""

SURVIVAL_BY_AGE_INTERVAL = f"""{WITH_FILLED_AGES}, fitted AS {AGE_INTERVAL_EDGES}, binned AS (
    SELECT {bin_index("filled_age", 5)} AS i, age, filled_age, survived
    FROM aged, fitted WHERE dataset = 'train'
)
SELECT {_BIN_COLUMNS},
    count(age) AS n_known, avg(survived) FILTER (age IS NOT NULL) AS known_rate,
    count(filled_age) AS n_passengers, avg(survived) AS survival_rate
FROM (SELECT *, unnest(range(5)) AS i FROM fitted WHERE edges[1] IS NOT NULL)
LEFT JOIN binned USING (i) GROUP BY ALL"""

SURVIVAL_BY_YEAR_OF_AGE = f"""{WITH_PASSENGERS}
SELECT trunc(age)::INT AS age_years, {RATE_COLUMNS} FROM train WHERE age IS NOT NULL GROUP BY ALL"""

SURVIVAL_BY_TICKET = f"""
SELECT ticket, {RATE_COLUMNS} FROM passengers_train WHERE ticket IS NOT NULL GROUP BY ticket"""

SURVIVAL_BY_FEATURE_PATTERN = f"""{WITH_PASSENGERS}, patterns AS (
    SELECT pclass, sex_code, coalesce({age_band("age")}, -1) AS age_band,
        {fare_band(FILLED_FARE)} AS fare_band, port_code, is_alone, title_code, survived
    FROM train WHERE is_accepted
)
SELECT * EXCLUDE (survived), count(*) AS n_passengers, sum(survived)::BIGINT AS n_survived,
    avg(survived) AS survival_rate
FROM patterns GROUP BY ALL"""

PORT_COLUMN_COUNTS = f"""{WITH_PASSENGERS}
SELECT embarked, count(*) AS n_passengers, count(survived) AS n_survived,
    count(pclass) AS n_pclass, count(full_name) AS n_full_name, count(sex) AS n_sex,
    count(age) AS n_age, count(sibsp) AS n_sibsp, count(parch) AS n_parch,
    count(ticket) AS n_ticket, count(fare) AS n_fare, count(cabin) AS n_cabin
FROM train WHERE embarked IS NOT NULL GROUP BY embarked"""

PORT_MEANS = f"""{WITH_PASSENGERS}
SELECT embarked, count(*) AS n_passengers, avg(pclass) AS mean_pclass,
    avg({FILLED_FARE}) AS mean_fare, avg(family_size) AS mean_family_size
FROM train WHERE embarked IS NOT NULL GROUP BY embarked"""

TITLE_SURVIVAL_CROSSTAB = f"""{WITH_PASSENGERS}
SELECT raw_title, count(*) FILTER (survived = 0) AS n_died,
    count(*) FILTER (survived = 1) AS n_survived
FROM train WHERE raw_title IS NOT NULL AND survived IS NOT NULL GROUP BY raw_title"""

CLASS_FARE_SUMMARY = f"""{WITH_PASSENGERS}
SELECT pclass, count(*) AS n_fares, median(fare) AS median_fare, max(fare) AS max_fare,
    avg(fare) AS mean_fare, min(fare) AS min_fare
FROM train WHERE pclass IS NOT NULL AND fare <> 0 GROUP BY pclass"""

MEAN_FARE_BY_OUTCOME = f"""{WITH_PASSENGERS}
SELECT survived, count(*) AS n_passengers, avg(fare) AS mean_fare,
    avg({fare_band(FILLED_FARE)}) AS mean_fare_band
FROM train WHERE survived IS NOT NULL GROUP BY survived"""

MEAN_CLASS_BY_FARE = f"""{WITH_PASSENGERS}
SELECT fare, count(*) AS n_passengers, avg(pclass) AS mean_pclass
FROM (SELECT {FILLED_FARE} AS fare, pclass FROM passengers WHERE dataset = 'test')
WHERE fare IS NOT NULL GROUP BY fare"""

LINEITEM_PRICE_BIN_RETURN_RATE = f"""
WITH items AS (
    SELECT l_extendedprice AS price, (l_returnflag = 'R')::INT AS is_returned
    FROM lineitem WHERE isfinite(l_extendedprice)
), fitted AS (
    SELECT {quartile_edges("price")} AS edges FROM items HAVING list_unique(edges) = 5
), binned AS (
    SELECT {bin_index("price", 4)} AS i, price, is_returned FROM items, fitted
)
SELECT {_BIN_COLUMNS}, count(price) AS n_rows, avg(is_returned) AS return_rate
FROM (SELECT *, unnest(range(4)) AS i FROM fitted) LEFT JOIN binned USING (i) GROUP BY ALL"""

FEATURE_CORRELATIONS = WITH_PASSENGERS + "\nUNION ALL".join(
    f"""
SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_rows,
    if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
FROM train WHERE is_accepted AND {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in combinations(
        "survived pclass sex_code age sibsp parch fare port_code is_alone title_code".split(),
        2,
    )
)
