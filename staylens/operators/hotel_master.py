"""Which names and addresses mean the same hotel, and which hotels are near.

An export knows a hotel by free text only.  One address may carry several
names, and one name may be spelt with several addresses of the same city.
Reviews that are linked by a chain of such matches belong to one hotel.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.text import strip_unicode
from staylens.operators.components import connected_components
from staylens.session import shared_dir

EARTH_RADIUS_KM = 6371.0088

MASTER_COLUMNS = ["hotel_id", "names", "addresses", "number_of_reviews", "average_score"]


def _usable(latitude: Column, longitude: Column) -> Column:
    """Both coordinates are there and can be real ones; 0 stands for unknown."""
    return latitude.between(-90, 90) & longitude.between(-180, 180) & (latitude != 0) & (longitude != 0)


def _named_addresses(clean: DataFrame) -> DataFrame:
    """One row per address and name, with its first review, score sums and position."""
    latitude, longitude = F.col("hotel_latitude"), F.col("hotel_longitude")
    located = F.when(_usable(latitude, longitude), F.col("review_id"))
    return (
        clean.where(strip_unicode(F.col("hotel_address")) != "")
        .groupBy("hotel_address", "city", F.nullif(strip_unicode(F.col("hotel_name")), F.lit("")).alias("name"))
        .agg(
            F.min("review_id").alias("first_review"),
            F.count("score").alias("scores"),
            F.sum("score").alias("score_sum"),
            F.min(located).alias("located_review"),
            F.min_by(F.struct(latitude.alias("latitude"), longitude.alias("longitude")), located).alias("position"),
        )
    )


def hotel_master(clean: DataFrame) -> DataFrame:
    """One row per hotel: its names and addresses, its scores and its position.

    Two clean reviews are of one hotel if their addresses are equal, or if
    both city and name are, apart from white space around the name.  So are
    reviews linked by a chain of such matches.  Blank names link nothing, and
    reviews without an address are left out.

    ``hotel_id`` is the hotel's lowest review_id; ``latitude`` and
    ``longitude`` are those of its first review that states usable ones.
    """
    shared_dir(clean.sparkSession)
    # A row per spelling, not per review: large hotels are small from here on.
    spellings = _named_addresses(clean).checkpoint()
    addresses = spellings.groupBy("hotel_address").agg(F.min("first_review").alias("address_id"))
    names = spellings.where("name is not null").groupBy("city", "name").agg(F.min("first_review").alias("name_id"))
    identified = spellings.join(addresses, "hotel_address")
    links = identified.join(names, ["city", "name"]).select("address_id", "name_id")
    hotels = connected_components(links).withColumnRenamed("id", "address_id")
    return (
        identified.join(hotels, "address_id", "left")
        .groupBy(F.coalesce("component", "address_id").alias("hotel_id"))
        .agg(
            F.sort_array(F.collect_set("name")).alias("names"),
            F.sort_array(F.collect_set("hotel_address")).alias("addresses"),
            F.sum("scores").alias("number_of_reviews"),
            (F.sum("score_sum") / F.nullif(F.sum("scores"), F.lit(0))).alias("average_score"),
            F.min_by("position", "located_review").alias("position"),
        )
        .select(*MASTER_COLUMNS, "position.latitude", "position.longitude")
    )


def distance_km(a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    """Great-circle distance of two (latitude, longitude) pairs in degrees."""
    (lat_a, lng_a), (lat_b, lng_b) = ([F.radians(c) for c in p] for p in (a, b))
    h = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lng_b - lng_a) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cell(latitude: Column, longitude: Column, side_km: float) -> list[Column]:
    """The cube that holds a place, in a grid of cubes through the whole globe.

    Unlike cells of degrees, cubes are equally wide everywhere and know no
    date line or poles.  Places within ``side_km`` lie in touching cubes, as
    the straight line between them is shorter than the way over ground.
    """
    lat, lng = F.radians(latitude), F.radians(longitude)
    axes = (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))
    return [F.floor(EARTH_RADIUS_KM * axis / side_km) for axis in axes]


def compare_nearby(hotels: DataFrame, within_km: float = 1.0) -> DataFrame:
    """Each located and scored hotel against all others at most ``within_km`` away.

    ``hotels`` comes from :func:`hotel_master`.  Returns one row per hotel
    with the number of rivals, how many of them have a higher mean score (to
    six decimals) and the plain mean of theirs, which is null without rivals.

    Only hotels in touching grid cells meet in the join.
    """
    placed = hotels.where("average_score is not null and latitude is not null and longitude is not null").select(
        "hotel_id", "latitude", "longitude", "average_score"
    )
    here = placed.withColumn("_cell", F.array(*_cell(F.col("latitude"), F.col("longitude"), within_km)))
    steps = F.array(*(F.array(*map(F.lit, step)) for step in product((-1, 0, 1), repeat=3)))
    around = here.select(
        *(F.col(c).alias(f"_{c}") for c in placed.columns),
        F.explode(F.transform(steps, lambda s: F.zip_with("_cell", s, lambda c, d: c + d))).alias("_cell"),
    )
    near = distance_km((F.col("latitude"), F.col("longitude")), (F.col("_latitude"), F.col("_longitude"))) <= within_km
    better = F.round("_average_score", 6) > F.round("average_score", 6)
    rivals = (
        here.join(around, "_cell")
        .where((F.col("hotel_id") != F.col("_hotel_id")) & near)
        .groupBy("hotel_id")
        .agg(
            F.count("*").alias("rivals"),
            F.count_if(better).alias("better_rivals"),
            F.avg("_average_score").alias("rival_average_score"),
        )
    )
    none = F.lit(0).cast("long")
    return placed.join(rivals, "hotel_id", "left").select(
        *placed.columns,
        F.coalesce("rivals", none).alias("rivals"),
        F.coalesce("better_rivals", none).alias("better_rivals"),
        "rival_average_score",
    )
