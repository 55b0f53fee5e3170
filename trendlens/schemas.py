"""Declared schemas of every stored dataset. Nothing is ever inferred."""

from pyspark.sql import types as T

S = T.StringType()

COUNTRIES = T.StructType([
    T.StructField("country_id", S),
    T.StructField("country_name", S),
    T.StructField("latitude", T.DecimalType(9, 6)),
    T.StructField("longitude", T.DecimalType(9, 6)),
])

STOP_WORDS = T.StructType([T.StructField("word", S)])

USERS = T.StructType([T.StructField("user_id", S), T.StructField("user_name", S)])

USER_COUNTRIES = T.StructType([T.StructField("user_id", S), T.StructField("country_id", S)])

SEARCH_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("query_country", S),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", S),
])

STREAM_POSTS = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("post_id", S),
    T.StructField("author_id", S),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("text", S),
    T.StructField("country_name", S),
])

TWEETS = T.StructType([
    T.StructField("tweet_id", S),
    T.StructField("author_id", S),
    T.StructField("tweet", S),
    T.StructField("tweet_date", T.DateType()),
    T.StructField("country_id", S),
])

TOKEN_PAIR = T.StructType([T.StructField("token", S), T.StructField("n", T.LongType())])
TOKEN_LIST = T.ArrayType(TOKEN_PAIR)

TOKEN_COUNTS = T.StructType([
    T.StructField("doc_id", S),
    T.StructField("country", S),
    T.StructField("date", S),
    T.StructField("tokens", TOKEN_LIST),
    T.StructField("inserted_at", T.TimestampNTZType()),
])

TOKEN_DOCS = T.StructType([
    T.StructField("country", S),
    T.StructField("date", S),
    T.StructField("tokens", TOKEN_LIST),
])

DASHBOARD = T.StructType([
    T.StructField("Country", S),
    T.StructField("Latitude", T.DoubleType()),
    T.StructField("Longitude", T.DoubleType()),
    T.StructField("Tokens", S),
])

# One post as the recent-search service returns it. Unknown keys are ignored.
POST = T.StructType([
    T.StructField("id", S),
    T.StructField("author_id", S),
    T.StructField("created_at", S),
    T.StructField("lang", S),
    T.StructField("text", S),
    T.StructField("referenced_tweets", T.ArrayType(T.StructType([
        T.StructField("type", S), T.StructField("id", S)]))),
])

CORRUPT = "_corrupt_record"

PAGE_BODY = T.StructType([
    T.StructField("data", T.ArrayType(POST)),
    T.StructField("includes", T.StructType([
        T.StructField("users", T.ArrayType(T.StructType([
            T.StructField("id", S), T.StructField("username", S)]))),
    ])),
    T.StructField(CORRUPT, S),
])

# Column limits of the relational posts table (characters).
TWEETS_LIMITS = {"tweet_id": 25, "author_id": 50, "country_id": 25}
COUNTRIES_LIMITS = {"country_id": 2, "country_name": 50}
