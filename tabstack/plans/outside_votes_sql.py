"""DuckDB SQL equivalents of the queries in :mod:`.outside_votes`."""

from tabstack.plans.shared_sql import WITH_PASSENGERS

_WITH_VOTES = f"""{WITH_PASSENGERS}, votes AS (
    SELECT DISTINCT * FROM outside_votes
    WHERE passenger_id NOTNULL AND model_name NOTNULL AND fold NOTNULL AND vote IN (0, 1)
)"""

MEAN_FOLD_VOTES = f"""{_WITH_VOTES}
SELECT passenger_id, model_name, count(*) AS n_votes, count(DISTINCT fold) AS n_folds,
    avg(vote) AS mean_vote, list(fold ORDER BY fold) = [0, 1, 2, 3, 4] AS is_complete
FROM votes SEMI JOIN passengers_test USING (passenger_id) GROUP BY ALL"""

VOTES_TO_LEVEL_TWO = f"""{_WITH_VOTES}
SELECT dataset, passenger_id, survived,
    avg(vote) FILTER (model_name = 'm1') AS m1, avg(vote) FILTER (model_name = 'm2') AS m2,
    avg(vote) FILTER (model_name = 'm3') AS m3, avg(vote) FILTER (model_name = 'm4') AS m4,
    avg(vote) FILTER (model_name = 'm5') AS m5
FROM passengers JOIN votes USING (passenger_id)
WHERE model_name IN ('m1', 'm2', 'm3', 'm4', 'm5') GROUP BY ALL"""

ALIGN_VOTES_WITH_LABELS = f"""{_WITH_VOTES}, voted AS (
    SELECT model_name, count(DISTINCT vote) = 2 AS has_both_votes,
        passenger_id IN (SELECT passenger_id FROM passengers) AS is_known,
        passenger_id IN (SELECT passenger_id FROM train WHERE survived NOTNULL) AS is_labelled
    FROM votes GROUP BY model_name, passenger_id
)
SELECT model_name, count(*) FILTER (is_labelled) AS n_paired,
    (SELECT count(survived) FROM train) - n_paired AS n_unvoted,
    count(*) FILTER (is_known AND NOT is_labelled) AS n_unlabelled,
    count(*) FILTER (NOT is_known) AS n_unknown,
    count(*) FILTER (is_labelled AND has_both_votes) AS n_conflicting,
    n_paired = (SELECT count(survived) FROM train) AND n_unknown + n_conflicting = 0 AS is_aligned
FROM voted GROUP BY model_name"""

VOTE_ACCURACY_BY_MODEL = f"""{_WITH_VOTES}
SELECT model_name, count(*) AS n_pairs, count(*) FILTER (vote = survived) AS n_correct,
    n_correct / n_pairs AS accuracy, (rank() OVER (ORDER BY accuracy DESC))::INT AS accuracy_rank
FROM votes JOIN train USING (passenger_id) WHERE survived NOTNULL GROUP BY model_name"""
