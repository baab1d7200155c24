"""Small handwritten test tables. All names and malformed lines are synthetic."""

from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tabstack.passengers import tables

NAN = float("nan")
HUGE_ID = 2**62

SCHEMAS = {
    "passengers_train": to_arrow_schema(tables.TRAIN_SCHEMA),
    "passengers_test": to_arrow_schema(tables.TEST_SCHEMA),
    "passenger_feed": to_arrow_schema(tables.FEED_SCHEMA),
    "manifest_lines": to_arrow_schema(tables.MANIFEST_SCHEMA),
    "outside_votes": pa.schema(
        {
            "passenger_id": "int64",
            "model_name": "string",
            "fold": "int32",
            "vote": "int32",
        }
    ),
    "draft_submission": pa.schema({"passenger_id": "int64", "survived": "int32"}),
    "review_list": pa.schema({"passenger_id": "int64", "remark": "string"}),
    "category_codes": pa.schema(
        {"feature": "string", "raw_value": "string", "category_code": "int32"}
    ),
    "lineitem": pa.schema({"l_extendedprice": "float64", "l_returnflag": "string"}),
}


def write(output_dir, rows_by_table):
    """Write every table to ``output_dir`` as Parquet. Tables not in ``rows_by_table`` are empty."""
    for name in SCHEMAS:
        write_rows(output_dir / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(output_dir)


def write_rows(path, table_name, rows):
    schema = SCHEMAS[table_name]
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def passenger(passenger_id, **changes):
    defaults = {
        "survived": 0,
        "pclass": 3,
        "full_name": "Vorn, Mr. Abe",
        "sex": "male",
        "age": 30.0,
        "sibsp": 0,
        "parch": 0,
        "ticket": "BLOCK",
        "fare": 8.0,
        "cabin": None,
        "embarked": "S",
    }
    return {"passenger_id": passenger_id, **defaults, **changes}


def make_message(message_id, passenger_id, day=1, hour=12, **changes):
    sent_at = day and datetime(2025, 3, day, hour, tzinfo=UTC)
    return {
        "message_id": message_id,
        "sent_at": sent_at,
        **passenger(passenger_id, **changes),
    }


def make_manifest_rows(**lines_by_dataset):
    lines = [
        (dataset, f"{dataset}.csv", line_no, text)
        for dataset, texts in lines_by_dataset.items()
        for line_no, text in enumerate(texts, 1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines, 1)]


_FEMALE_SURVIVOR = {"sex": "female", "survived": 1}

_EDGE_CASE_TRAIN = [
    passenger(
        HUGE_ID + 1,
        **_FEMALE_SURVIVOR,
        full_name="St. Vorn, Mrs. Ula",
        fare=7.925,
        age=32.5,
    ),
    passenger(HUGE_ID, full_name="Véry.Long, MR. " + "a" * 20_000, fare=14.5, age=16.9),
    passenger(
        HUGE_ID + 2,
        **_FEMALE_SURVIVOR,
        full_name="Orr, Mlle. Ive",
        pclass=1,
        fare=31.275,
        age=0.17,
    ),
    passenger(
        HUGE_ID + 3,
        **_FEMALE_SURVIVOR,
        full_name="Orr, Mme. Ada",
        pclass=1,
        fare=31.3,
        ticket="A 1",
    ),
    passenger(
        HUGE_ID + 4,
        full_name="Orr, Don. Ugo",
        pclass=1,
        fare=0.0,
        ticket="A 1",
        sibsp=10,
    ),
    passenger(
        -5,
        **_FEMALE_SURVIVOR,
        full_name="Pell, the Countess. of (X)",
        age=NAN,
        fare=NAN,
        parch=2,
    ),
    passenger(
        1, full_name=None, age=None, fare=None, ticket=None, embarked=None, sibsp=None
    ),
    passenger(
        2,
        full_name="",
        sex="Male",
        ticket="",
        cabin="",
        embarked="",
        fare=-0.0,
        age=64.0,
    ),
    passenger(
        3,
        full_name="Ряд, no title",
        survived=None,
        age=76.0,
        fare=512.3292,
        embarked="Q",
    ),
    passenger(
        4, pclass=None, sex=None, fare=0.0, age=None, ticket="block", embarked="s"
    ),
    passenger(
        5,
        **_FEMALE_SURVIVOR,
        full_name="Tam, Dona. Io",
        pclass=2,
        fare=0.0,
        embarked="C",
        age=48.0,
    ),
    passenger(
        6,
        **_FEMALE_SURVIVOR,
        full_name="Tam, Ms. Jo",
        pclass=7,
        fare=None,
        ticket="",
        age=None,
    ),
    passenger(
        7, full_name="Tam, Master. Bo", survived=1, age=-0.5, fare=-3.0, ticket="A 1"
    ),
    passenger(
        8, full_name="Tam, Prof. Cy", sex="female ", embarked="S ", parch=None, fare=9.5
    ),
    passenger(
        9,
        **_FEMALE_SURVIVOR,
        full_name="no title",
        age=None,
        ticket="",
        fare=20.0,
        cabin="B1 B2",
    ),
    passenger(10, fare=10.0, embarked="C"),
    passenger(11, age=None, fare=11.0, embarked="Q"),
]

_EDGE_CASE_TEST = [
    passenger(11, sex="female", age=100.0, fare=1000.0),
    passenger(20, sex="Female", age=NAN, fare=NAN),
    passenger(21, full_name=None, age=None, fare=0.0, ticket="A 1", embarked=None),
    passenger(22, pclass=None, age=3.0, fare=None, ticket=None, embarked="X"),
    passenger(
        23, full_name="Ash, Rev. Al", sex=None, pclass=1, fare=0.0, ticket="unseen"
    ),
    passenger(
        24, full_name="Ash, Miss. Em", sex="female", age=None, fare=-10.0, sibsp=1
    ),
]

_EDGE_CASE_LINES = make_manifest_rows(
    train=[
        "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked\r",
        '1,0,3,"Vorn, Mr. Abe ""Ace""",male,22,1,0,A/5 1,7.25,,S\r',
        '1,0,3,"Vorn, Mr. Abe ""Ace""",male,22,1,0,A/5 1,7.25,,C',
        '"2","1","001"," Ряд, Mrs. É ",female,-0.5,0,0,"",71,"""",\r',
        '3,1,1,"' + 'x"",' * 20_000 + '",female,,,,,,,',
        "4,2,1,Bare,male,99999999999,0,0,T,1,,S\r\r",
        "-9223372036854775808,,,,,,,,,,,",
        "",
        "\r",
        " ",
        "PassengerId,again",
        "PassengerId",
        '5,0,3,"Cut, Mr. Sho',
        '5,0,3,Lost" quote,male,1,0,0,T,1,,S',
        '5,0,3,"Late" text,male,1,0,0,T,1,,S',
        '5,0,3, "Padded",male,1,0,0,T,1,,S',
        "5,0,3,Extra,male,1,0,0,T,1,,S,",
        "5,0,1.0,Name,male,1,0,0,T,1,,S",
        "5,0,3,Name,male,3O,0,0,T,1,,S",
        '5,0,3,Name,male,1,0,0,T,"12,50",,S',
        "5,0,3,Name,male,1.,0,0,T,1,,S",
        "5,0,3,Name,male,1e3,0,0,T,NaN,,S",
        "5,0,3,Name,male,1, 0,+0,T,1,,S",
        "5,0,3,Name,male,1,٣,0,T,1,,S",
        "5,0,3,Name,male,1,0,2147483648,T,1,,S",
        "5,0,3,Name,male,1,0,0,T," + "9" * 400 + ",,S",
        "9223372036854775808,0,3,Name,male,1,0,0,T,1,,S",
        ",0,x,Name,male,1,0,0,T,1,,S",
        '"",0,3,Name,male,1,0,0,T,1,,S',
    ],
    test=[
        "PassengerId,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked",
        '7,2,"Ash, Miss. Em",female,,0,0,99999999999999999999,12,,Q',
        "8,0,3,Labelled,male,1,0,0,T,1,,S",
    ],
)

_EDGE_CASE_VOTES = [
    *[(5, model, 0, 1) for model in ("m1", "m2", "m3", "m4", "m5", "M1", "trial")],
    *[
        (20, model, fold, fold % 2)
        for model in ("m1", "m2", "m3", "m4", "m5")
        for fold in range(5)
    ],
    *[(21, "m1", fold, 1) for fold in (0, 1, 2, 3, 7)],
    *[(20, "m1", 0, 0)] * 3,
    (20, "m2", 0, 1),
    (5, "m1", 0, 0),
    (5, "m2", 1, 1),
    (3, "m1", 0, 1),
    (11, "m3", 2, 1),
    (999, "m4", 0, 1),
    (999, "stranger", 0, 1),
    (None, "m1", 0, 1),
    (6, None, 0, 1),
    (6, "m1", None, 1),
    (6, "m1", 0, None),
    (6, "m1", 0, -1),
]

EDGE_CASE_TABLES = {
    "passengers_train": _EDGE_CASE_TRAIN,
    "passengers_test": _EDGE_CASE_TEST,
    "manifest_lines": _EDGE_CASE_LINES,
    "outside_votes": _EDGE_CASE_VOTES,
    "passenger_feed": [
        *[make_message(1, 30, hour=0, age=NAN, fare=0.0)] * 3,
        make_message(2, 30, hour=23, age=None, fare=NAN, embarked=None),
        make_message(3, None, day=2, fare=None, embarked=""),
        make_message(4, 31, day=None),
    ],
    "draft_submission": [
        (11, 1),
        (20, 0),
        (20, 0),
        (21, None),
        (22, -1),
        (22, 1),
        (99, 2),
        (99, 1),
    ]
    + [(None, 1)] * 2,
    "review_list": [
        (-5, "a"),
        (-5, "a"),
        (-5, None),
        (None, "b"),
        (20, "c"),
        (HUGE_ID + 1, "d"),
    ],
    "category_codes": [
        ("sex", "male", 20),
        ("sex", "male", 20),
        ("sex", "female", None),
        ("sex", None, 5),
        ("title", "Mr", 30),
        ("title", "Mr", 10),
        ("title", "", 7),
        ("embarked", "C", 1),
        ("embarked", "male", 2),
    ],
    "lineitem": [
        *[(price, "R") for price in (1.0, 2.0, NAN, None, float("inf"), float("-inf"))],
        (3.0, None),
        (10.0, "r"),
    ],
}
