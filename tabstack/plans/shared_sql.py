"""DuckDB fragments for the ``*_sql`` modules.

Those modules state what the queries beside them return, in the plainest SQL and with every constant
spelt out again, so that the tests can compare two independent formulations.
"""

_NAN_AS_NULL = "if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare"

# Defines ``passengers`` (both tables, with the stateless derived columns) and ``train``.
WITH_PASSENGERS = rf"""
WITH stacked AS (
    SELECT 'train' AS dataset, * REPLACE ({_NAN_AS_NULL}) FROM passengers_train
    UNION ALL BY NAME
    SELECT 'test' AS dataset, * REPLACE ({_NAN_AS_NULL}) FROM passengers_test
), passengers AS (
    SELECT *,
        sibsp + parch + 1 AS family_size,
        coalesce(sibsp + parch = 0, false)::INT AS is_alone,
        regexp_extract(full_name, '([A-Za-z]+)\.', 1) AS raw_title,
        CASE
            WHEN raw_title IN (
                'Capt', 'Col', 'Countess', 'Dr', 'Jonkheer', 'Major', 'Lady', 'Rev', 'Sir'
            ) THEN 'BigPotato'
            WHEN raw_title IN ('Mlle', 'Ms', 'Dona') THEN 'Miss'
            WHEN raw_title = 'Mme' THEN 'Mrs'
            WHEN raw_title = 'Don' THEN 'Mr'
            ELSE raw_title
        END AS title,
        coalesce(list_position(['BigPotato', 'Master', 'Miss', 'Mrs', 'Mr'], title), 0)
            AS title_code,
        CASE sex WHEN 'female' THEN 0 WHEN 'male' THEN 1 END AS sex_code,
        CASE coalesce(embarked, 'C') WHEN 'S' THEN 0 WHEN 'Q' THEN 1 WHEN 'C' THEN 2 END
            AS port_code,
        pclass IS NOT NULL AND sex_code IS NOT NULL AND port_code IS NOT NULL
            AND (dataset = 'test' OR survived IS NOT NULL) AS is_accepted
    FROM stacked
), train AS (
    SELECT * FROM passengers WHERE dataset = 'train'
)"""

FILLED_FARE = "coalesce(fare, (SELECT median(fare) FROM train))"
RATE_COLUMNS = "count(*) AS n_passengers, count(survived) AS n_labelled, avg(survived) AS survival_rate"


def count_edges_below(value: str, edges: list[str]) -> str:
    """How many of the edges lie strictly below the value."""
    return "(" + " + ".join(f"({value} > {edge})::INT" for edge in edges) + ")"


def fare_band(fare: str) -> str:
    return count_edges_below(fare, ["7.925e0", "14.5e0", "31.275e0"])


def age_band(age: str) -> str:
    return count_edges_below(f"trunc({age})", ["16", "32", "48", "64"])


def bin_index(value: str, n_bins: int) -> str:
    """The bin of a value under the list ``edges``, which includes the outer ones."""
    return count_edges_below(
        value, [f"edges[{position}]" for position in range(2, n_bins + 1)]
    )


def quartile_edges(value: str) -> str:
    return f"quantile_cont({value}, [0e0, 0.25e0, 0.5e0, 0.75e0, 1e0])"


# One row with the six ``edges`` of the equal-width age intervals.
AGE_INTERVAL_EDGES = """(
    SELECT list_transform(range(6), lambda i:
        least_age - margin + i * (greatest_age - least_age + 2 * margin) / 5
            - CASE WHEN i = 0 THEN 0.001 * (greatest_age - least_age) ELSE 0 END) AS edges
    FROM (
        SELECT min(trunc(age)) AS least_age, max(trunc(age)) AS greatest_age,
            CASE WHEN least_age < greatest_age THEN 0 WHEN least_age = 0 THEN 0.001
                ELSE 0.001 * abs(least_age) END AS margin
        FROM train
    )
)"""

# Extends ``WITH_PASSENGERS`` by ``aged``, which has the bounds and the randomly ``filled_age``.
# SQL cannot state a draw, so it needs a table ``drawn_ages`` (dataset, passenger_id, drawn_age).
WITH_FILLED_AGES = f"""{WITH_PASSENGERS}, bounds AS (
    SELECT dataset,
        trunc(avg(age)) AS mean_age,
        trunc(avg(age) - stddev_samp(age))::INT AS low_bound,
        trunc(avg(age) + stddev_samp(age))::INT AS high_bound
    FROM passengers GROUP BY dataset
), aged AS (
    SELECT *,
        if(low_bound <= drawn_age AND drawn_age < high_bound, drawn_age, NULL) AS valid_draw,
        coalesce(trunc(age), if(low_bound < high_bound, valid_draw, mean_age))::INT AS filled_age
    FROM passengers JOIN bounds USING (dataset) LEFT JOIN drawn_ages USING (dataset, passenger_id)
)"""

# Extends ``WITH_PASSENGERS`` by ``with_medians``, which has each passenger's group medians.
WITH_GROUP_MEDIANS = f"""{WITH_PASSENGERS}, with_medians AS (
    SELECT *, (SELECT median(age) FROM train) AS overall_age
    FROM passengers
    LEFT JOIN (
        SELECT pclass, median(fare) AS class_fare FROM train WHERE fare <> 0 GROUP BY pclass
    ) USING (pclass)
    LEFT JOIN (
        SELECT ticket, median(fare) AS ticket_fare FROM train WHERE fare <> 0 GROUP BY ticket
    ) USING (ticket)
    LEFT JOIN (
        SELECT title, pclass, median(age) AS group_age FROM train GROUP BY title, pclass
    ) USING (title, pclass)
)"""

MOST_FREQUENT_PORT = """(
    SELECT embarked FROM train WHERE embarked IS NOT NULL
    GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1
)"""


def survival_by_factors(*factors: str) -> str:
    return WITH_PASSENGERS + "\nUNION ALL".join(f"""
SELECT '{factor}' AS factor, {factor}::VARCHAR AS factor_value, {RATE_COLUMNS}
FROM train WHERE {factor} IS NOT NULL GROUP BY {factor}""" for factor in factors)
