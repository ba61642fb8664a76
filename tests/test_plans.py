"""Test each plan against its reference SQL on sample, edge-case (broadcasts disabled) and empty data."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from chartlake.operators import skew
from chartlake.plans.catalog import all_plans
from chartlake.plans.silver import SILVER_CATEGORIES_LOAD_SQL
from tests.support import assert_same_table, run_sql

DATASETS = (
    ["sample", "odd", "empty"] if "TEST_DATA_DIR" in os.environ else ["odd", "empty"]
)
PLANS = all_plans()
WITH_SQL = [name for name, plan in PLANS.items() if plan.sql]
WITHOUT_SQL = [name for name, plan in PLANS.items() if not plan.sql]


@pytest.fixture(scope="module")
def folders(request):
    return {dataset: request.getfixturevalue(f"{dataset}_dir") for dataset in DATASETS}


@pytest.fixture(scope="module")
def results(request, spark, shuffling_spark, folders):
    """Yield a future per selected case, run concurrently as each is too small to saturate the machine.

    The hot-key threshold is lowered so the edge-case data exercises the skew-handling paths.
    """

    def run_case(name, dataset):
        return (
            PLANS[name]
            .run(shuffling_spark if dataset == "odd" else spark, folders[dataset])
            .toArrow()
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    cases = dict.fromkeys((case["name"], case["data"]) for case in selected_params)
    pool = ThreadPoolExecutor(max_workers=6)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "MIN_HOT_ROWS", 10)
        yield {case: pool.submit(run_case, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", DATASETS)
@pytest.mark.parametrize("name", WITH_SQL)
def test_plan_matches_reference_sql(results, folders, name, data):
    result = results[name, data].result()
    assert_same_table(result, run_sql(folders[data], PLANS[name].sql))
    assert result.num_rows or data == "empty"


@pytest.mark.parametrize("data", ["odd", "empty"])
@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_plan_without_sql_handles_edge_case_and_empty_data(results, name, data):
    assert results[name, data].result().num_rows or data == "empty"
