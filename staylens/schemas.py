"""Column lists and schemas shared by every job."""

from pyspark.sql import types as T

# Columns of the raw review export, in export order.  Every export field is
# text; only the delivery key and arrival time are typed.
RAW_TEXT_COLUMNS = [
    "Hotel_Address",
    "Additional_Number_of_Scoring",
    "Review_Date",
    "Average_Score",
    "Hotel_Name",
    "Reviewer_Nationality",
    "Negative_Review",
    "Review_Total_Negative_Word_Counts",
    "Total_Number_of_Reviews",
    "Positive_Review",
    "Review_Total_Positive_Word_Counts",
    "Total_Number_of_Reviews_Reviewer_Has_Given",
    "Reviewer_Score",
    "Tags",
    "days_since_review",
    "lat",
    "lng",
]
RAW_COLUMNS = ["review_id", *RAW_TEXT_COLUMNS, "ingested_at"]

RAW_SCHEMA = T.StructType(
    [T.StructField("review_id", T.LongType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in RAW_TEXT_COLUMNS]
    + [T.StructField("ingested_at", T.TimestampType(), False)]
)

# The 13 columns of the clean review file, in their fixed export order.
CLEAN_EXPORT_COLUMNS = [
    "hotel_address",
    "hotel_name",
    "reviewer_origin",
    "number_user_reviews",
    "score",
    "hotel_latitude",
    "hotel_longitude",
    "review_text",
    "sentiment",
    "visit_length",
    "trip_type",
    "visitor_type",
    "city",
]

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType(), False),
        T.StructField("ingested_at", T.TimestampType(), False),
        T.StructField("hotel_address", T.StringType(), True),
        T.StructField("hotel_name", T.StringType(), True),
        T.StructField("reviewer_origin", T.StringType(), True),
        T.StructField("number_user_reviews", T.IntegerType(), True),
        T.StructField("score", T.DoubleType(), True),
        T.StructField("hotel_latitude", T.DoubleType(), True),
        T.StructField("hotel_longitude", T.DoubleType(), True),
        T.StructField("review_text", T.StringType(), True),
        T.StructField("sentiment", T.IntegerType(), True),
        T.StructField("visit_length", T.IntegerType(), True),
        T.StructField("trip_type", T.StringType(), True),
        T.StructField("visitor_type", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
    ]
)
CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]

SUMMARY_COLUMNS = [
    "hotel_address",
    "average_score",
    "standard_deviation",
    "skew",
    "number_of_reviews",
]

DIRECTORY_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType(), True),
        T.StructField("hotel_address", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
    ]
)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("hotel_address", T.StringType(), True),
        T.StructField("average_score", T.DoubleType(), True),
        T.StructField("standard_deviation", T.DoubleType(), True),
        T.StructField("skew", T.DoubleType(), True),
        T.StructField("number_of_reviews", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
    ]
)

METRIC_COLUMNS = ["subset", "label", "prediction", "n", "accuracy"]
