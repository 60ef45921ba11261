"""Check that queries with shuffles return the same result when shuffle output is lost mid-run."""

import pytest

from sirenhouse.llm import queries
from tests.building import collect_sorted
from tests.test_executor_loss import losing_executors


@pytest.mark.thorough
@pytest.mark.parametrize(
    "query",
    [
        queries.jaccard_components,
        queries.swap_packing,
        queries.importance_resampling,
        queries.template_extraction,
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, samples, no_broadcasts, query):
    data_dir = str(samples / "sf0.01")
    expected = collect_sorted(query(spark, data_dir))
    with losing_executors(spark, every_secs=2):
        assert collect_sorted(query(spark, data_dir)) == expected
