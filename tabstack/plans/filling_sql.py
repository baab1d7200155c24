"""DuckDB SQL equivalents of the queries in :mod:`.filling`."""

from tabstack.plans.shared_sql import (
    MOST_FREQUENT_PORT,
    FILLED_FARE,
    WITH_FILLED_AGES,
    WITH_GROUP_MEDIANS,
    WITH_PASSENGERS,
)

FILL_FARE_TRAIN_MEDIAN = f"""{WITH_PASSENGERS}
SELECT dataset, passenger_id, {FILLED_FARE} AS fare, passengers.fare IS NULL AS was_missing
FROM passengers"""

FILL_PORT_MODE = f"""{WITH_PASSENGERS}
SELECT dataset, passenger_id, coalesce(embarked, {MOST_FREQUENT_PORT}) AS embarked,
    passengers.embarked IS NULL AS was_missing
FROM passengers"""

FILL_FARE_CLASS_CONSTANT = f"""{WITH_PASSENGERS}
SELECT dataset, passenger_id, coalesce(own_fare, set_fare) AS fare,
    own_fare IS NULL AND set_fare IS NOT NULL AS was_filled
FROM (
    SELECT dataset, passenger_id, fare AS own_fare,
        CASE pclass WHEN 1 THEN 61 WHEN 2 THEN 15 WHEN 3 THEN 8 END AS set_fare
    FROM passengers
)"""

FILL_AGE_RANDOM = f"""{WITH_FILLED_AGES}
SELECT dataset, passenger_id, filled_age AS age, aged.age IS NULL AS was_missing,
    low_bound, high_bound
FROM aged"""

FILL_ZERO_FARE_CLASS_MEDIAN = f"""{WITH_GROUP_MEDIANS}
SELECT dataset, passenger_id, if(fare = 0, coalesce(class_fare, 0), fare) AS fare,
    coalesce(with_medians.fare = 0 AND class_fare IS NOT NULL, false) AS was_replaced
FROM with_medians"""

CHECK_FARE_REPAIR = f"""{WITH_GROUP_MEDIANS}
SELECT dataset, count(*) FILTER (fare = 0 AND class_fare IS NOT NULL) AS n_zero_replaced,
    count(*) FILTER (repaired = 0) AS n_zero_left, count(*) - count(repaired) AS n_missing_left,
    min(repaired) AS min_fare
FROM (SELECT *, if(fare = 0, coalesce(class_fare, 0), {FILLED_FARE}) AS repaired FROM with_medians)
GROUP BY dataset"""

FILL_FARE_TICKET_MEDIAN = f"""{WITH_GROUP_MEDIANS}
SELECT dataset, passenger_id, coalesce(nullif(fare, 0), ticket_fare, class_fare) AS fare,
    CASE WHEN with_medians.fare <> 0 THEN 'own' WHEN ticket_fare IS NOT NULL THEN 'ticket'
        WHEN class_fare IS NOT NULL THEN 'class' ELSE 'none' END AS fare_source
FROM with_medians"""

FILL_AGE_GROUP_MEDIAN = f"""{WITH_GROUP_MEDIANS}
SELECT dataset, passenger_id, coalesce(age, group_age, overall_age) AS age,
    CASE WHEN with_medians.age IS NOT NULL THEN 'own' WHEN group_age IS NOT NULL THEN 'group'
        WHEN overall_age IS NOT NULL THEN 'overall' ELSE 'none' END AS age_source
FROM with_medians"""
