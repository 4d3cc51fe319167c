"""Similar hotels against a plain comparison of every two of a city."""

import math
from collections import Counter, defaultdict

import pytest

from staylens.operators import cleaning, similar_hotels, text
from staylens.sources.tables import read_raw_reviews


@pytest.mark.parametrize("tile_hotels", [128, 3])
def test_equals_all_pairs(spark, odd, tile_hotels):
    clean = cleaning.current_clean_reviews(read_raw_reviews(spark, odd))
    rows = clean.select("review_id", "hotel_address", "city", "review_text").collect()
    tf = defaultdict(Counter)
    for r in text.term_frequencies(clean, 500).collect():
        tf[r["review_id"]][r["bucket"]] = r["tf"]
    df = Counter(b for terms in tf.values() for b in terms)
    profiles, city = defaultdict(Counter), {}
    for r in rows:
        if r["hotel_address"] is not None:
            city[r["hotel_address"]] = r["city"]
            for b, n in tf[r["review_id"]].items():
                profiles[r["hotel_address"]][b] += n * math.log((len(rows) + 1) / (df[b] + 1))
    length = {a: math.sqrt(sum(x * x for x in p.values())) for a, p in profiles.items()}
    expected = {}
    for a, p in profiles.items():
        near = []
        for b, q in profiles.items():
            dot = sum(x * q[i] for i, x in p.items() if i in q)
            if a != b and city[a] == city[b] and dot > 0:
                near.append((-round(dot / length[a] / length[b], 6), b))
        expected |= {(a, i): (b, -s) for i, (s, b) in enumerate(sorted(near)[:5], 1)}
    terms = similar_hotels.hotel_terms(clean, 500)
    found = similar_hotels.similar_hotels(terms, len(rows), num_features=500, tile_hotels=tile_hotels).collect()
    assert len(expected) > 20
    assert {(r["hotel_address"], r["rank"]): (r["similar_address"], round(r["similarity"], 6)) for r in found} == expected
