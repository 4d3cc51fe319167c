"""Hotel jobs over the shipped tables equal independent DuckDB SQL."""

import pytest

from staylens.plans import hotels as plans
from tests.conftest import assert_same_rows

CASES = [
    (plans.hotel_summary, plans.HOTEL_SUMMARY_SQL, False),
    (plans.best_hotels, plans.BEST_HOTELS_SQL, True),
    (plans.worst_hotels, plans.WORST_HOTELS_SQL, True),
    (plans.most_reviewed_hotels, plans.MOST_REVIEWED_HOTELS_SQL, True),
    (plans.top_rated_hotels, plans.TOP_RATED_HOTELS_SQL, True),
    (plans.hotel_listing, plans.HOTEL_LISTING_SQL, False),
    (plans.best_hotels_by_city, plans.BEST_HOTELS_BY_CITY_SQL, False),
    (plans.hotel_population_stats, plans.HOTEL_POPULATION_STATS_SQL, False),
    (plans.hotel_name_address_conflicts, plans.HOTEL_NAME_ADDRESS_CONFLICTS_SQL, False),
    (plans.build_hotel_directory, plans.HOTEL_DIRECTORY_SQL, False),
    (plans.build_hotel_report, plans.HOTEL_REPORT_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_hotel_job_equals_sql(spark, request, which, job, sql, ordered):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql, ordered=ordered)
