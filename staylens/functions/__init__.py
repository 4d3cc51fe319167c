"""Column expressions used by the jobs.  All are built-in Spark SQL
expressions, so they run inside the JVM with whole-stage code generation
where Spark supports it."""

from staylens.functions.text import (
    ASCII_WHITESPACE,
    UNICODE_WHITESPACE,
    blank_placeholder,
    merge_review_text,
    strip_ascii,
    strip_unicode,
)
from staylens.functions.numbers import parse_decimal, parse_integer
from staylens.functions.tags import (
    PARTY_TYPES,
    TRIP_TAGS,
    parse_tags,
    trip_type,
    visit_length,
    visitor_type,
)
from staylens.functions.places import CITIES, city_from_address
from staylens.functions.dates import parse_review_date, utc_day
from staylens.functions.hashing import seeded_percent
