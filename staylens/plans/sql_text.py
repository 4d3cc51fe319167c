"""Shared pieces of the DuckDB statements that state what the jobs return.

Each job module keeps the statement for its own result beside its code; the
statements start from the cleaning steps below, written independently of
the Spark code in plain DuckDB SQL over views named after the tables.
"""

from staylens.functions.text import ASCII_WHITESPACE, UNICODE_WHITESPACE


def _chars(chars: str) -> str:
    return "(" + " || ".join(f"chr({ord(c)})" for c in chars) + ")"


# White-space sets as DuckDB string expressions.
ASCII_WS_SQL = _chars(ASCII_WHITESPACE)
UNICODE_WS_SQL = _chars(UNICODE_WHITESPACE)

DECIMAL_SQL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
INTEGER_SQL = r"[+-]?[0-9]+"


def decimal_sql(expr: str) -> str:
    t = f"trim({expr}, {ASCII_WS_SQL})"
    return f"(CASE WHEN regexp_full_match({t}, '{DECIMAL_SQL}') THEN TRY_CAST({t} AS DOUBLE) END)"


def integer_sql(expr: str) -> str:
    t = f"trim({expr}, {ASCII_WS_SQL})"
    return f"(CASE WHEN regexp_full_match({t}, '{INTEGER_SQL}') THEN TRY_CAST({t} AS INTEGER) END)"


def tags_sql(expr: str) -> str:
    return (
        f"list_transform(string_split(translate(coalesce({expr}, ''), '[]''', ''), ','), "
        f"lambda x: trim(x, {UNICODE_WS_SQL}))"
    )


def review_date_sql(expr: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({expr}, '%m/%d/%Y') AS DATE) "
        f"WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END)"
    )


CITY_SQL = """(CASE WHEN contains(coalesce(Hotel_Address, ''), 'Amsterdam') THEN 'Amsterdam'
    WHEN contains(coalesce(Hotel_Address, ''), 'London') THEN 'London'
    WHEN contains(coalesce(Hotel_Address, ''), 'Barcelona') THEN 'Barcelona'
    WHEN contains(coalesce(Hotel_Address, ''), 'Vienna') THEN 'Vienna'
    WHEN contains(coalesce(Hotel_Address, ''), 'Milan') THEN 'Milan'
    ELSE 'Paris' END)"""

REVIEW_TEXT_SQL = (
    "(CASE WHEN Positive_Review IS NULL OR Positive_Review = 'No Positive' THEN '' ELSE Positive_Review END"
    " || CASE WHEN Negative_Review IS NULL OR Negative_Review = 'No Negative' THEN '' ELSE Negative_Review END)"
)


def last_stay_tag_sql(tags: str) -> str:
    return f"list_filter({tags}, lambda t: contains(t, 'Stayed'))[-1]"


def visit_length_sql(tags: str) -> str:
    second = f"string_split({last_stay_tag_sql(tags)}, ' ')[2]"
    return f"(CASE WHEN regexp_full_match({second}, '{INTEGER_SQL}') THEN TRY_CAST({second} AS INTEGER) END)"


# Maximal runs of characters that are not white space (Python's str.split()).
WORD_RUN_SQL = (
    "[^\\t\\n\\x0B\\f\\r \\x{1C}-\\x{1F}\\x{85}\\x{A0}\\x{1680}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+"
)


def clean_select_sql(source: str, extra: str = "") -> str:
    """SELECT producing the clean columns from raw rows of ``source``,
    followed by the raw columns listed in ``extra``."""
    tags = tags_sql("Tags")
    tail = f", {extra}" if extra else ""
    return f"""
SELECT review_id, ingested_at,
  Hotel_Address AS hotel_address, Hotel_Name AS hotel_name, Reviewer_Nationality AS reviewer_origin,
  {integer_sql('Total_Number_of_Reviews_Reviewer_Has_Given')} AS number_user_reviews,
  {decimal_sql('Reviewer_Score')} AS score,
  {decimal_sql('lat')} AS hotel_latitude,
  {decimal_sql('lng')} AS hotel_longitude,
  {REVIEW_TEXT_SQL} AS review_text,
  CASE WHEN {decimal_sql('Reviewer_Score')} >= 6.0 THEN 1
       WHEN {decimal_sql('Reviewer_Score')} IS NOT NULL THEN 0 END AS sentiment,
  {visit_length_sql(tags)} AS visit_length,
  CASE list_filter({tags}, lambda t: t IN ('Business trip', 'Leisure trip'))[-1]
       WHEN 'Business trip' THEN 'Business' WHEN 'Leisure trip' THEN 'Leisure' END AS trip_type,
  list_filter({tags}, lambda t: t IN ('Couple', 'Family with older children', 'Family with young children',
       'Group', 'Solo traveler', 'Travelers with friends'))[-1] AS visitor_type,
  {CITY_SQL} AS city{tail}
FROM {source}
WHERE {REVIEW_TEXT_SQL} <> ''"""


# The ASCII white-space characters the text models split on.
_SPLIT_WS = "(chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def tokens_sql(expr: str) -> str:
    """Lower-cased tokens split at each ASCII white-space character, with
    trailing empty tokens dropped (so white-space-only text has none)."""
    body = f"rtrim(lower({expr}), {_SPLIT_WS})"
    return (
        f"(CASE WHEN {expr} = '' THEN [''] WHEN {body} = '' THEN CAST([] AS VARCHAR[]) "
        f"ELSE regexp_split_to_array({body}, '[ \\t\\n\\x0B\\f\\r]') END)"
    )


CURRENT_REVIEWS_CTE = """current_raw AS (
  SELECT * FROM raw_reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
)"""

# WITH clause defining ``current_raw`` (latest version of every review),
# ``clean`` (every kept raw row), ``current_clean`` (kept rows of the latest
# versions), ``current_clean_dated`` and ``clean_dated`` (the same with the
# raw Review_Date).
CLEAN_CTES = f"""WITH {CURRENT_REVIEWS_CTE},
clean AS ({clean_select_sql('raw_reviews')}),
current_clean AS ({clean_select_sql('current_raw')}),
current_clean_dated AS ({clean_select_sql('current_raw', 'Review_Date')}),
clean_dated AS ({clean_select_sql('raw_reviews', 'Review_Date')})
"""
