import math

import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def awkward_docs(spark):
    """Edge-case documents, with extra columns whose names collide with internal ones."""
    return corpus.with_conflicting_columns(
        corpus.make_dataframe(spark, corpus.edge_case_rows())
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    vectors = [
        [1, 2],
        [1, 2],
        None,
        [None, 1],
        [math.nan, 1],
        [math.inf, 0],
        [0, 0],
        [-1, 0.3],
    ]
    return corpus.write_folder(
        tmp_path_factory.mktemp("awkward_corpus"),
        documents=corpus.edge_case_rows(),
        labels=[
            (20, 1),
            (30, 0),
            (40, None),
            (None, 1),
            (7, 0),
            (7, 1),
            (50, 5),
            (60, 0),
        ],
        benchmark=[
            (1, None),
            (2, ""),
            (None, corpus.generate_text(4, 30)),
            (3, "one"),
            (3, "one"),
        ],
        embeddings=[(50 * i, vector) for i, vector in enumerate(vectors)],
    )


@pytest.fixture(scope="session")
def no_rows_dir(tmp_path_factory):
    return corpus.write_folder(tmp_path_factory.mktemp("no_corpus"))


@pytest.fixture(params=["data_dir", "awkward_dir", "no_rows_dir"])
def any_dir(request):
    """Parametrize a test over the generated, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)
