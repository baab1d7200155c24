import pytest

from tabstack import limits
from tabstack.llm import queries
from tests.test_executor_loss import assert_recovers_from_executor_loss


@pytest.mark.parametrize(
    "query",
    [
        queries.token_file_index,
        queries.simhash_groups,
        queries.language_model_scores,
        queries.shard_assignment,
    ],
)
def test_query_recovers_from_executor_loss(spark, data_dir, set_limit, query):
    set_limit(limits.BROADCAST_BYTES, 0)
    assert_recovers_from_executor_loss(spark, data_dir, query)
