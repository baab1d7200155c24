"""DuckDB SQL equivalents of the rule-based queries in :mod:`.evaluating`."""

BASELINE_ACCURACY = """
WITH labelled AS (
    SELECT * FROM passengers_train WHERE survived IS NOT NULL
), guesses AS (
    SELECT 'sex' AS rule_name, survived, coalesce(sex = 'female', false)::INT AS guess FROM labelled
    UNION ALL
    SELECT 'majority', survived, (SELECT avg(survived) > 0.5 FROM labelled)::INT FROM labelled
)
SELECT rule_name, count(survived) AS n_labelled,
    count(*) FILTER (guess = 1) AS n_predicted_survivors,
    count(*) FILTER (guess = survived) AS n_correct, n_correct / nullif(n_labelled, 0) AS accuracy
FROM (VALUES ('sex'), ('majority')) rules(rule_name) LEFT JOIN guesses USING (rule_name)
GROUP BY rule_name"""

OOF_CUSTOM_LEARNER = """
WITH folded AS (
    SELECT passenger_id, ticket, survived, (ntile(5) OVER (ORDER BY passenger_id) - 1)::INT AS fold
    FROM passengers_train WHERE survived IS NOT NULL
), fitted AS (
    SELECT * FROM (SELECT *, unnest(range(5)) AS model FROM folded) WHERE model <> fold
), by_ticket AS (
    SELECT model, ticket, nullif(avg(survived), 0.5) AS ticket_rate FROM fitted GROUP BY ALL
), overall AS (
    SELECT model, avg(survived) AS overall_rate FROM fitted GROUP BY model
), asked AS (
    SELECT 'train' AS dataset, passenger_id, ticket, fold, fold AS model FROM folded
    UNION ALL SELECT 'test', passenger_id, ticket, NULL, unnest(range(5)) FROM passengers_test
)
SELECT dataset, passenger_id, fold,
    avg((coalesce(ticket_rate, overall_rate, 0) > 0.5)::INT) AS prediction
FROM asked LEFT JOIN by_ticket USING (model, ticket) LEFT JOIN overall USING (model)
GROUP BY ALL"""
