"""City of a hotel from its free-text address."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cities tested in this order; the first one contained in the address wins.
CITIES = ["Amsterdam", "London", "Barcelona", "Vienna", "Milan"]
# City of every address that names none of the above.
DEFAULT_CITY = "Paris"


def city_from_address(col: Column) -> Column:
    """First of CITIES contained in the address (case-sensitive), else Paris.

    A NULL address counts as ''.  A Paris street named after Amsterdam is
    therefore filed under Amsterdam, as the address rule always did.
    """
    address = F.coalesce(col, F.lit(""))
    result = None
    for city in CITIES:
        cond = address.contains(city)
        result = F.when(cond, F.lit(city)) if result is None else result.when(cond, F.lit(city))
    return result.otherwise(F.lit(DEFAULT_CITY))
