"""Record schemas, cleaned column orders and the fixed values cleaning needs.

One raw schema per entity serves batch files and streams alike. Every field
is nullable: producers send whatever the source row holds.
"""

from __future__ import annotations

from pyspark.sql import types as T

POSTS, GEO, USERS = "posts", "geo", "users"
ENTITIES = (POSTS, GEO, USERS)

# Landed tables: one row per record landed from a topic, with the topic
# partition it landed in.
LANDED_TABLES = {POSTS: "post_records", GEO: "geo_records", USERS: "user_records"}
LANDING_COLUMN = "topic_partition"

# Key field of each raw record (posts call it ``index``; cleaning renames it).
RAW_KEY = {POSTS: "index", GEO: "ind", USERS: "ind"}

RAW_POST_SCHEMA = T.StructType([
    T.StructField("index", T.LongType()),
    T.StructField("unique_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("poster_name", T.StringType()),
    T.StructField("follower_count", T.StringType()),
    T.StructField("tag_list", T.StringType()),
    T.StructField("is_image_or_video", T.StringType()),
    T.StructField("image_src", T.StringType()),
    T.StructField("downloaded", T.LongType()),
    T.StructField("save_location", T.StringType()),
    T.StructField("category", T.StringType()),
])

RAW_GEO_SCHEMA = T.StructType([
    T.StructField("ind", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("country", T.StringType()),
])

RAW_USER_SCHEMA = T.StructType([
    T.StructField("ind", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("age", T.LongType()),
    T.StructField("date_joined", T.StringType()),
])

RAW_SCHEMAS = {POSTS: RAW_POST_SCHEMA, GEO: RAW_GEO_SCHEMA, USERS: RAW_USER_SCHEMA}

CLEAN_POST_COLUMNS = (
    "ind", "unique_id", "title", "description", "follower_count", "poster_name",
    "tag_list", "is_image_or_video", "image_src", "save_location", "category",
)
CLEAN_GEO_COLUMNS = ("ind", "country", "coordinates", "timestamp")
CLEAN_USER_COLUMNS = ("ind", "user_name", "age", "date_joined")

CLEAN_POST_SCHEMA = T.StructType([
    T.StructField("ind", T.LongType()),
    T.StructField("unique_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("follower_count", T.IntegerType()),
    T.StructField("poster_name", T.StringType()),
    T.StructField("tag_list", T.StringType()),
    T.StructField("is_image_or_video", T.StringType()),
    T.StructField("image_src", T.StringType()),
    T.StructField("save_location", T.StringType()),
    T.StructField("category", T.StringType()),
])
CLEAN_GEO_SCHEMA = T.StructType([
    T.StructField("ind", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    T.StructField("timestamp", T.TimestampType()),
])
CLEAN_USER_SCHEMA = T.StructType([
    T.StructField("ind", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("age", T.LongType()),
    T.StructField("date_joined", T.TimestampType()),
])

# Values the producers write when a source field is missing. Cleaning turns
# a value exactly equal to its column's placeholder into NULL (whole value,
# case-sensitive, only in the named column).
PLACEHOLDERS = {
    "title": "No Title Data Available",
    "description": "No description available Story format",
    "poster_name": "User Info Error",
    "follower_count": "User Info Error",
    "tag_list": "N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e",
    "image_src": "Image src error.",
}

# Label the media downloader puts in front of the saved path.
SAVE_LOCATION_LABEL = "Local save in "

# Wire format of every time text: UTC, whole seconds, no zone.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# Uploader age bands, inclusive bounds; ages below 18 or NULL get no band.
AGE_BANDS = (("18-24", 18, 24), ("25-35", 25, 35), ("36-50", 36, 50), ("50+", 51, None))

# Stream and topic names of each entity.
STREAM_NAMES = {POSTS: "socialfeed-pin", GEO: "socialfeed-geo", USERS: "socialfeed-user"}
TOPIC_NAMES = {POSTS: "socialfeed.pin", GEO: "socialfeed.geo", USERS: "socialfeed.user"}

# Columns of a consumed stream row and of a producer message to the topic proxy.
STREAM_RECORD_SCHEMA = T.StructType([
    T.StructField("sequence_number", T.LongType()),
    T.StructField("stream_name", T.StringType()),
    T.StructField("shard_id", T.StringType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("approximate_arrival_timestamp", T.TimestampType()),
    T.StructField("data", T.BinaryType()),
])
TOPIC_MESSAGE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])
