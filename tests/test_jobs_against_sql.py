"""Check that every job with a reference SQL query returns exactly that query's rows.

Physical plans for results and intermediate writes must not contain unscalable operators.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from ledgerloom.crosscheck import has_sql, get_result_sql
from ledgerloom.jobs import JOBS
from ledgerloom.operators.skew import TASK_ROWS_SETTING
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    create_session_with_config,
)

# Force the small edge-case feeds onto the large-scale code paths: skew splitting and shuffle joins.
LARGE_SCALE_CONFIG = {TASK_ROWS_SETTING: 20, "spark.sql.autoBroadcastJoinThreshold": -1}

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def assert_scalable(df):
    plan = get_physical_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


def compare(session, data_dir, job):
    result_df = JOBS[job](session, data_dir)
    assert_scalable(result_df)
    assert_matches_sql(result_df, data_dir, get_result_sql(job))


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir, empty_dir):
    """Run the selected test cases concurrently, since no single case saturates the cores."""
    inputs = {
        "sample": (spark, sample_dir),
        "odd": (create_session_with_config(spark, LARGE_SCALE_CONFIG), odd_dir),
        "empty": (spark, empty_dir),
    }
    selected = (item for item in request.session.items if item.module is request.module)
    cases = [
        (item.callspec.params["job"], item.callspec.params["feeds"])
        for item in selected
    ]
    original_write = DataFrameWriter.parquet

    def check_plan_and_write(writer, *args, **kwargs):
        assert_scalable(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        yield {
            (job, feeds): pool.submit(compare, *inputs[feeds], job)
            for job, feeds in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("feeds", ["sample", "odd", "empty"])
@pytest.mark.parametrize("job", list(filter(has_sql, JOBS)))
def test_job_matches_reference_sql(comparisons, job, feeds):
    comparisons[job, feeds].result()
