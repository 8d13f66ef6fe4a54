"""Fixed schemas of every table and message the library reads or writes."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _side() -> StructType:
    return StructType([
        StructField("user", StructType([StructField("name", StringType())])),
        StructField("rating", IntegerType()),
    ])


# One game as returned by the tv and export feeds.
RAW_GAME = StructType([
    StructField("id", StringType()),
    StructField("speed", StringType()),
    StructField("status", StringType()),
    StructField("players", StructType([StructField("white", _side()), StructField("black", _side())])),
    StructField("opening", StructType([StructField("name", StringType())])),
    StructField("winner", StringType()),
])

# A landed feed row: the raw game plus where and when it was seen and when the file arrived.
FEED_ROW = StructType(RAW_GAME.fields + [
    StructField("channel", StringType()),
    StructField("observed_at", TimestampType()),
    StructField("landed_at", TimestampType()),
])

# Stored response bodies of either feed.
FEED_BODY = StructType([
    StructField("body_id", LongType()),
    StructField("feed", StringType()),
    StructField("channel", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("http_status", IntegerType()),
    StructField("body", StringType()),
])

# The flat record sent to the topics; winner is left out of the JSON when null.
RECORD_FIELDS = ["id", "speed", "status", "white", "black", "white_rating", "black_rating", "opening_name", "type"]
RECORD = StructType([
    StructField("id", StringType()),
    StructField("speed", StringType()),
    StructField("status", StringType()),
    StructField("white", StringType()),
    StructField("black", StringType()),
    StructField("white_rating", IntegerType()),
    StructField("black_rating", IntegerType()),
    StructField("opening_name", StringType()),
    StructField("type", StringType()),
    StructField("winner", StringType()),
])

# A finished game as decoded from the all_games topic.
ENDED = StructType([
    StructField("id", StringType()),
    StructField("rated", BooleanType()),
    StructField("speed", StringType()),
    StructField("status", StringType()),
    StructField("white", StringType()),
    StructField("black", StringType()),
    StructField("white_rating", IntegerType()),
    StructField("black_rating", IntegerType()),
    StructField("opening_name", StringType()),
    StructField("winner", StringType()),
])

# A running game as decoded from the real_time topic.
LIVE = StructType([
    StructField("id", StringType()),
    StructField("speed", StringType()),
    StructField("status", StringType()),
    StructField("white", StringType()),
    StructField("black", StringType()),
    StructField("white_rating", IntegerType()),
    StructField("black_rating", IntegerType()),
])

# One message of a topic log.
MESSAGE = StructType([
    StructField("offset", LongType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("ts", TimestampType()),
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
])

# One JSON line received by the router.
INBOUND = StructType([
    StructField("received_at", TimestampType()),
    StructField("peer", StringType()),
    StructField("line", StringType()),
])

# A document of either search index.
INDEX_DOC = StructType([
    StructField("doc_id", StringType()),
    StructField("index_name", StringType()),
    StructField("indexed_at", TimestampType()),
    StructField("id", StringType()),
    StructField("rated", BooleanType()),
    StructField("speed", StringType()),
    StructField("status", StringType()),
    StructField("white", StringType()),
    StructField("black", StringType()),
    StructField("white_rating", IntegerType()),
    StructField("black_rating", IntegerType()),
    StructField("opening_name", StringType()),
    StructField("winner", StringType()),
    StructField("prediction", DoubleType()),
])

# Labelled historical games: every column is text, as in the CSV file.
TRAINING_COLUMNS = ["id", "speed", "status", "white", "black", "white_rating", "black_rating", "opening_name", "winner"]
TRAINING_TEXT = StructType([StructField(name, StringType()) for name in TRAINING_COLUMNS])

#: One row per poll of a tv channel's page, with the ids of the games it showed.
CHANNEL_LINEUP = StructType([
    StructField("poll_id", LongType()),
    StructField("channel", StringType()),
    StructField("polled_at", TimestampType()),
    StructField("ids", ArrayType(StringType())),
])
