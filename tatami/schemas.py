"""Explicit schemas of every table the library reads, writes or hands between steps."""

from pyspark.sql import types as T

ATHLETE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("nickname", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)

# The match table as stored in snapshots: year stays text, as the pages print it.
MATCH = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("year", T.StringType()),
        T.StructField("competition", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("weight", T.StringType()),
    ]
)

# The match table in database types (year as an integer), as extraction produces it.
MATCH_TYPED = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("competition", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("weight", T.StringType()),
    ]
)

PERFORMANCE = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("athlete_id", T.LongType()),
        T.StructField("result", T.StringType()),
    ]
)

# First schema version: URLs lived in their own table.
ATHLETE_URL = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("athlete_id", T.LongType()),
    ]
)

PAGES = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

CELL = T.StructType(
    [
        T.StructField("text", T.StringType()),
        T.StructField("span_text", T.StringType()),
        T.StructField("href", T.StringType()),
    ]
)

TABLE_ROWS = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("row_pos", T.IntegerType()),
        T.StructField("cells", T.ArrayType(CELL)),
    ]
)

# Column order of each snapshot table when written, as the loaders expect it.
SNAPSHOT_COLUMNS = {
    "athlete": ["id", "name", "nickname", "url"],
    "match": ["id", "year", "competition", "method", "stage", "weight"],
    "performance": ["match_id", "athlete_id", "result"],
}

SNAPSHOT_SCHEMAS = {"athlete": ATHLETE, "match": MATCH, "performance": PERFORMANCE}
