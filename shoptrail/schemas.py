"""Input table schemas and constants for their column names and values."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Event types: page view, purchase, add to cart and add to favorites.
BEHAVIORS = ("pv", "buy", "cart", "fav")
VIEW, PURCHASE, CART, FAVORITE = BEHAVIORS

# The numeric fields of a page, in file order.
MEASURES = (
    "topic_confidence",
    "word_count",
    "link_count",
    "image_share",
    "markup_share",
    "date_mentions",
    "list_entries",
    "url_depth",
    "has_byline",
    "typo_rate",
    "load_ms",
    "is_archived",
)

# Class names for page labels 0 and 1, and the missing-value placeholder used in page files.
CLASS_NAMES = ("ephemeral", "evergreen")
UNKNOWN = "?"

EVENT_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("item_id", LongType()),
        StructField("category_id", LongType()),
        StructField("behavior", StringType()),
        StructField("epoch_s", LongType()),
    ]
)

LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("delivered_at", TimestampType()),
        StructField("line", StringType()),
    ]
)

PAGE_SCHEMA = StructType(
    [
        StructField("page_id", LongType()),
        StructField("url", StringType()),
        StructField("snippet", StringType()),
        StructField("category", StringType()),
        *(StructField(name, DoubleType()) for name in MEASURES),
        StructField("label", IntegerType()),
    ]
)

WATCHLIST_SCHEMA = StructType([StructField("item_id", LongType())])

INT_DRAW_SCHEMA = StructType(
    [StructField("id", LongType()), StructField("x", LongType())]
)
