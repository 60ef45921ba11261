"""Compare every query that has a plain SQL equivalent with DuckDB's result on the same files."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from sirenhouse.catalog import QUERIES
from sirenhouse.operators.sizes import BROADCAST_LIMIT_SETTING
from sirenhouse.plain_sql import UNSPECIFIED_COLUMNS, has_plain_sql, plain_sql
from sirenhouse.session import using_settings
from tests.building import write_export
from tests.comparing import assert_matches_sql

QUERIES_WITH_SQL = [name for name in QUERIES if has_plain_sql(name)]
MAIN_LOADS = (
    "bronze_load",
    "silver_load",
    "gold_load",
    "delta_file_load",
    "duplicate_purge",
    "raw_archive",
)


def compare(spark, name, location):
    actual_df = QUERIES[name](spark, location)
    assert_matches_sql(
        actual_df, location, plain_sql(name), UNSPECIFIED_COLUMNS.get(name, ())
    )


def compare_selected(request, spark, location):
    """Return completed comparison futures, by query name, for the selected tests that use the calling fixture.

    Comparisons run concurrently because no single one saturates the cores.
    """
    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(compare, spark, name, location) for name in query_names
        }


@pytest.fixture(scope="module")
def rough_comparisons(request, spark, rough_export):
    return compare_selected(request, spark, rough_export)


@pytest.fixture(scope="module")
def large_plan_comparisons(request, spark, rough_export):
    """Run the comparisons with the plans used at scale: no broadcasts, salted keys, indexes and many directories."""
    settings = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with using_settings(spark, settings), pytest.MonkeyPatch.context() as patch:
        patch.setattr("sirenhouse.operators.joins.FEWEST_SLICE_ROWS", 20)
        patch.setattr("sirenhouse.sources.indexes.MOST_UNINDEXED_ROWS", 100)
        patch.setattr("sirenhouse.sources.warehouse.SMALL_TABLE_BYTES", 0)
        patch.setattr("sirenhouse.sources.warehouse.FOLDER_BYTES", 30_000)
        return compare_selected(request, spark, rough_export)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_dirty_data(rough_comparisons, name):
    rough_comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    [
        pytest.param(name, marks=() if name in MAIN_LOADS else pytest.mark.thorough)
        for name in QUERIES_WITH_SQL
    ],
)
def test_matches_sql_without_broadcasts(large_plan_comparisons, name):
    large_plan_comparisons[name].result()


@pytest.mark.thorough
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_largest_sample(spark, samples, name):
    compare(spark, name, str(samples / "sf0.1"))


@pytest.mark.thorough
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, tmp_path, name):
    compare(spark, name, write_export(tmp_path))
