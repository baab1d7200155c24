"""DuckDB SQL equivalents of the queries in :mod:`.ingestion`."""

_FIELD = '(?:"(?:[^"]|"")*"|[^",]*)'


def _is_integer(expr: str, integer_type: str) -> str:
    return f"(regexp_full_match({expr}, '-?[0-9]+') AND try_cast({expr} AS {integer_type}) NOTNULL)"


def _is_decimal(expr: str) -> str:
    return rf"regexp_full_match({expr}, '-?[0-9]+(\.[0-9]+)?')"


_NUMBER_CHECKS = {
    1: _is_integer("f[1]", "BIGINT"),
    **{i: _is_integer(f"f[{i}]", "INT") for i in (2, 3, 7, 8)},
    **{
        i: f"({_is_decimal(f'f[{i}]')} AND isfinite(try_cast(f[{i}] AS DOUBLE)))"
        for i in (6, 10)
    },
}
_HAS_BAD_NUMBER = " OR ".join(
    f"(f[{i}] NOTNULL AND {check} IS NOT TRUE)" for i, check in _NUMBER_CHECKS.items()
)

# Defines the ``judged`` CTE: each line's parse ``outcome`` and fields ``f`` in train schema order.
WITH_PARSED_LINES = rf"""
WITH trimmed AS (
    SELECT *, regexp_replace(line_text, '\r\z', '') AS text FROM manifest_lines
), split AS (
    SELECT *, list_transform(
        regexp_extract_all(text || ',', '({_FIELD}),', 1),
        lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
    ) AS fields
    FROM trimmed
), aligned AS (
    SELECT *, if(dataset = 'train', fields, fields[:1] || [NULL] || fields[2:]) AS f FROM split
), judged AS (
    SELECT *,
        CASE
            WHEN text = '' OR starts_with(text, 'PassengerId,') THEN 'skipped'
            WHEN NOT regexp_full_match(text, '{_FIELD}(?:,{_FIELD})*') THEN 'quoting'
            WHEN len(f) <> 12 THEN 'field_count'
            WHEN {_HAS_BAD_NUMBER} THEN 'bad_number'
            WHEN f[1] IS NULL THEN 'missing_id'
            ELSE 'loaded'
        END AS outcome
    FROM aligned
)"""

INGEST_MANIFESTS = f"""{WITH_PARSED_LINES}
SELECT line_id, dataset, file_name, f[1]::BIGINT AS passenger_id, f[2]::INT AS survived,
    f[3]::INT AS pclass, f[4] AS full_name, f[5] AS sex, f[6]::DOUBLE AS age, f[7]::INT AS sibsp,
    f[8]::INT AS parch, f[9] AS ticket, f[10]::DOUBLE AS fare, f[11] AS cabin, f[12] AS embarked
FROM judged WHERE outcome = 'loaded'"""

MANIFEST_REJECTS = f"""{WITH_PARSED_LINES}
SELECT line_id, file_name, line_no, outcome AS reason, line_text
FROM judged WHERE outcome NOT IN ('loaded', 'skipped')"""

INFER_MANIFEST_SCHEMA = f"""{WITH_PARSED_LINES}, cells AS (
    SELECT dataset, file_name, unnest(f) AS cell, unnest([
        'passenger_id', 'survived', 'pclass', 'full_name', 'sex', 'age',
        'sibsp', 'parch', 'ticket', 'fare', 'cabin', 'embarked'
    ]) AS column_name
    FROM judged WHERE outcome NOT IN ('skipped', 'quoting', 'field_count')
)
SELECT dataset, file_name, column_name,
    CASE
        WHEN count(cell) = 0 THEN NULL
        WHEN count(cell) = count(*) FILTER {_is_integer("cell", "BIGINT")} THEN 'bigint'
        WHEN count(cell) = count(*) FILTER ({_is_decimal("cell")}) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(cell) AS n_present, count(*) - count(cell) AS n_missing
FROM cells WHERE dataset = 'train' OR column_name <> 'survived'
GROUP BY dataset, file_name, column_name"""
