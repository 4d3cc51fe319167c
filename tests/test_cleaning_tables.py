"""The cleaning jobs over the shipped tables equal independent DuckDB SQL."""

import pytest

from staylens.operators import cleaning
from staylens.plans import sql_text
from staylens.sources.tables import read_raw_reviews
from tests.conftest import assert_same_rows

CLEAN_SQL = sql_text.CLEAN_CTES + "SELECT * FROM clean"
CURRENT_CLEAN_SQL = sql_text.CLEAN_CTES + "SELECT * FROM current_clean"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_clean_reviews_equal_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    clean = cleaning.clean_reviews(read_raw_reviews(spark, data_dir))
    assert_same_rows(clean, data_dir, CLEAN_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_current_clean_reviews_equal_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    clean = cleaning.current_clean_reviews(read_raw_reviews(spark, data_dir))
    assert_same_rows(clean, data_dir, CURRENT_CLEAN_SQL)
