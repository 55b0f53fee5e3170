"""Word documents exported from the document store as JSON lines.

Each line is ``{"_id": {"$oid": id}, "country": ..., "date": ..., "tokens": [[token, n], ...]}``.
Pairs are two-element JSON arrays, which do not parse as structs, so they are read as
arrays of text and converted. The schema is declared; a line that does not parse fails
the job and is named in the error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.operators.quality import fail_on_first

EXPORT_SCHEMA = T.StructType([
    T.StructField("_id", T.StructType([T.StructField("$oid", T.StringType())])),
    T.StructField("country", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("tokens", T.ArrayType(T.ArrayType(T.StringType()))),
    T.StructField("_corrupt_record", T.StringType()),
])


def read_token_docs_json(spark: SparkSession, path: str) -> DataFrame:
    """Documents as (doc_id, country, date, tokens) with tokens as (token, n) structs."""
    raw = (spark.read.schema(EXPORT_SCHEMA)
           .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record")
           .json(path))
    # One filtered pass that stops at the first bad line (the check reads a parsed column
    # too, as Spark does not scan for the corrupt-record column alone).
    checked = raw.withColumn("_line", F.coalesce("_corrupt_record", "date"))
    fail_on_first(checked, [("line does not parse", F.col("_corrupt_record").isNull())], "_line")
    pairs = F.transform("tokens", lambda p: F.struct(
        p[0].alias("token"), p[1].cast("bigint").alias("n")))
    return raw.select(F.col("_id.$oid").alias("doc_id"), "country", "date", pairs.alias("tokens"))


def json_text(col):
    """A value as JSON text: a quoted, escaped string, or ``null``."""
    return F.regexp_extract(F.to_json(F.array(col)), r"^\[(.*)\]$", 1)


def token_docs_json_lines(docs: DataFrame) -> DataFrame:
    """Export stored documents as JSON lines (one ``value`` per document), n as a number."""
    def pair(e):
        return F.concat(F.lit("["), json_text(e["token"]), F.lit(","), e["n"].cast("string"), F.lit("]"))

    body = F.concat(
        F.lit('{"_id":{"$oid":'), json_text("doc_id"), F.lit('},"country":'), json_text("country"),
        F.lit(',"date":'), json_text("date"),
        F.lit(',"tokens":['), F.array_join(F.transform("tokens", pair), ","), F.lit("]}"))
    return docs.select(body.alias("value"))
