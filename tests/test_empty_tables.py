import pytest

from courtcast import cli
from courtcast.sources.schemas import SCHEMAS
from tests.leagues import write_tables

# Jobs that return one row per model, feature or check, regardless of the input.
FIXED_ROW_COUNTS = {
    "baseline_metrics": 4,
    "feature_correlations": 66,
    "feature_scaler_fit": 11,
    "league_input_audit": 10,
    "logistic_coefficients": 12,
    "model_comparison": 4,
    "sequence_scaler_fit": 5,
    "tree_feature_importance": 22,
    "tree_model_search": 11,
}


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory, side_by_side):
    data_dir = write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, [])
    )
    return side_by_side(lambda job: job(spark, data_dir).collect())


@pytest.mark.parametrize("job", cli.jobs().values(), ids=cli.jobs())
def test_every_job_runs_on_empty_tables(runs, request, job):
    assert len(runs[request.node.name].result()) == FIXED_ROW_COUNTS.get(
        job.__name__, 0
    )
