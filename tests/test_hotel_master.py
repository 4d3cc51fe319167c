"""Hotels found behind names and addresses, and their neighbours."""

import math
import random
from collections import defaultdict

import pytest

from staylens.operators import components, hotel_master
from staylens.plans import hotel_master as jobs
from tests.conftest import assert_same_rows

CLEAN = (
    "review_id long, hotel_address string, city string, hotel_name string, score double, "
    "hotel_latitude double, hotel_longitude double"
)


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize(
    "job, sql", [(jobs.build_hotel_master, jobs.HOTEL_MASTER_SQL), (jobs.compare_nearby_hotels, jobs.NEARBY_HOTELS_SQL)]
)
def test_job_equals_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_names_and_addresses_by_hand(spark):
    rows = [
        (9, "1 Quay", "London", "Old Inn", 8.0, None, 1.0),
        (4, "1 Quay", "London", " New Inn ", 6.0, 51.0, -0.1),
        (7, "2 Lane", "London", "New Inn", None, 52.0, -0.2),
        (1, "3 Rue", "Paris", "New Inn", 5.0, 0.0, 2.0),  # another city
        (2, "4 Rue", "Paris", "new inn", None, 95.0, 2.0),  # another case
        (5, "5 Rue", "Paris", " ", 7.0, 48.0, 2.0),  # blank names link nothing
        (6, "6 Rue", "Paris", None, 9.0, 48.0, 2.0),
        (3, "\t", "Paris", "New Inn", 1.0, 48.0, 2.0),  # no address
        (8, None, "Paris", "New Inn", 1.0, 48.0, 2.0),
    ]
    found = hotel_master.hotel_master(spark.createDataFrame(rows, CLEAN)).orderBy("hotel_id").collect()
    assert [tuple(r) for r in found] == [
        (1, ["New Inn"], ["3 Rue"], 1, 5.0, None, None),
        (2, ["new inn"], ["4 Rue"], 0, None, None, None),
        (4, ["New Inn", "Old Inn"], ["1 Quay", "2 Lane"], 2, 7.0, 51.0, -0.1),
        (5, [], ["5 Rue"], 1, 7.0, 48.0, 2.0),
        (6, [], ["6 Rue"], 1, 9.0, 48.0, 2.0),
    ]


def test_a_long_chain_is_one_hotel(spark):
    """Address i shares a name with address i + 1, so all 120 are one hotel."""
    rows = [(2 * i + side, f"{i} Street", "Milan", f"Inn {i + side}", 5.0, None, None) for i in range(120) for side in (0, 1)]
    random.Random(2).shuffle(rows)
    (hotel,) = hotel_master.hotel_master(spark.createDataFrame(rows, CLEAN)).collect()
    assert (hotel["hotel_id"], len(hotel["names"]), len(hotel["addresses"]), hotel["number_of_reviews"]) == (0, 121, 120, 240)


def test_components_equal_plain_search(spark):
    rng = random.Random(7)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(500, i) for i in range(501, 560)] + [(None, 3)]
    near = defaultdict(set)
    for a, b in links:
        if a is not None and a != b:
            near[a].add(b)
            near[b].add(a)
    expected = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in expected:
                expected[node] = start
                todo += near[node]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len(expected) and {r["id"]: r["component"] for r in found} == expected


def kilometres(a, b):
    """By the angle between two unit vectors."""
    vectors = []
    for latitude, longitude in (a, b):
        lat, lng = math.radians(latitude), math.radians(longitude)
        vectors.append((math.cos(lat) * math.cos(lng), math.cos(lat) * math.sin(lng), math.sin(lat)))
    chord = math.dist(*vectors)
    return 2 * hotel_master.EARTH_RADIUS_KM * math.asin(chord / 2)


def test_neighbours_equal_brute_force(spark):
    """Around a city, the date line and a pole."""
    rng = random.Random(3)
    centres = [(48.85, 2.35)] * 120 + [(-17.0, 179.999)] * 60 + [(89.995, 10.0)] * 60
    hotels = []
    for i, (latitude, longitude) in enumerate(centres):
        wide = 40 if latitude > 89 else 0.02
        longitude = (longitude + rng.uniform(-wide, wide) + 180) % 360 - 180
        hotels.append((i, latitude + rng.uniform(-0.004, 0.004), longitude, rng.choice([6.0, 7.0, 7.0000001, 8.5])))
    frame = spark.createDataFrame(hotels, "hotel_id long, latitude double, longitude double, average_score double")
    found = {r["hotel_id"]: r for r in hotel_master.compare_nearby(frame).collect()}
    assert found.keys() == set(range(len(hotels)))
    for i, *place, score in hotels:
        rivals = [s for j, *other, s in hotels if j != i and kilometres(place, other) <= 1]
        row = found[i]
        assert (row["rivals"], row["better_rivals"]) == (len(rivals), sum(round(s, 6) > round(score, 6) for s in rivals))
        assert row["rival_average_score"] == (pytest.approx(sum(rivals) / len(rivals)) if rivals else None)
    assert 0 < sum(r["rivals"] > 0 for r in found.values())
