"""Run analytics over the shipped tables equal independent DuckDB SQL."""

import pytest

from staylens.plans import runs
from tests.conftest import assert_same_rows

CASES = [
    (runs.model_run_overview, runs.MODEL_RUN_OVERVIEW_SQL),
    (runs.run_accuracy, runs.RUN_ACCURACY_SQL),
    (runs.run_confusion_matrix, runs.RUN_CONFUSION_MATRIX_SQL),
    (runs.compare_classifiers, runs.COMPARE_CLASSIFIERS_SQL),
    (runs.regression_run_metrics, runs.REGRESSION_RUN_METRICS_SQL),
    (runs.accuracy_by_city, runs.ACCURACY_BY_CITY_SQL),
    (runs.misclassified_reviews, runs.MISCLASSIFIED_REVIEWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_run_job_equals_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)
