"""The country dimension as delivered: a headerless, unquoted CSV text file.

Lines are ``country_id,latitude,longitude,country_name`` with the name last. Fields are
trimmed (trailing spaces and carriage returns are common) and reordered to the table's
``country_id, country_name, latitude, longitude``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators.quality import fail_on_first

# A coordinate field: empty (no coordinate) or a plain decimal number.
OPTIONAL_NUMBER = r"\A([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))?\z"


def trim(col):
    """Trim a field and drop carriage returns."""
    return F.trim(F.regexp_replace(col, r"[\r\n]", ""))


def read_countries_csv(spark: SparkSession, path: str) -> DataFrame:
    """Parse the file; columns: line_no, country_id, country_name, latitude, longitude.

    The raw text is kept per field so that validation can name bad lines.
    """
    raw = spark.read.text(path).withColumn("line_no", F.monotonically_increasing_id())
    parts = F.split(F.col("value"), ",", -1)
    return raw.select(
        "line_no", F.col("value").alias("line"),
        F.size(parts).alias("n_fields"),
        trim(parts.getItem(0)).alias("country_id"),
        trim(F.element_at(parts, -1)).alias("country_name"),
        trim(parts.getItem(1)).alias("lat_text"),
        trim(parts.getItem(2)).alias("lon_text"),
    )


def validate_countries(parsed: DataFrame) -> None:
    """Fail, naming the line, on an empty or repeated id, an empty or too long name or id,
    or a non-numeric coordinate. Accepts both the raw parse and a typed table."""
    cols = parsed.columns
    lat = "lat_text" if "lat_text" in cols else "latitude"
    lon = "lon_text" if "lon_text" in cols else "longitude"
    line = F.col("line") if "line" in cols else F.concat_ws(",", "country_id", "country_name")
    checked = parsed.withColumn("_line", line)
    rules = [
        ("empty country_id", F.coalesce(F.col("country_id"), F.lit("")) != ""),
        ("empty country_name", F.coalesce(F.col("country_name"), F.lit("")) != ""),
        ("country_id over 2 characters", F.length("country_id") <= 2),
        ("country_name over 50 characters", F.length("country_name") <= 50),
        ("non-numeric latitude", F.coalesce(F.col(lat).cast("string"), F.lit("")).rlike(OPTIONAL_NUMBER)),
        ("non-numeric longitude", F.coalesce(F.col(lon).cast("string"), F.lit("")).rlike(OPTIONAL_NUMBER)),
    ]
    if "n_fields" in cols:
        rules.insert(0, ("not four fields", F.col("n_fields") == 4))
    fail_on_first(checked, rules, "_line")
    repeated = checked.groupBy("country_id").agg(F.count(F.lit(1)).alias("_n"),
                                                 F.min("_line").alias("_line")).where("_n > 1")
    fail_on_first(repeated, [("repeated country_id", F.lit(False))], "_line")


def to_table(parsed: DataFrame) -> DataFrame:
    """Typed rows of the dimension (after ``validate_countries``)."""
    return parsed.select(
        "country_id", "country_name",
        F.when(F.col("lat_text") != "", F.col("lat_text")).cast("decimal(9,6)").alias("latitude"),
        F.when(F.col("lon_text") != "", F.col("lon_text")).cast("decimal(9,6)").alias("longitude"))


def render_countries_csv(countries: DataFrame) -> DataFrame:
    """The dimension as the delivered file's lines (name last), for export and round trips."""
    return countries.select(F.concat_ws(
        ",", "country_id", F.coalesce(F.col("latitude").cast("string"), F.lit("")),
        F.coalesce(F.col("longitude").cast("string"), F.lit("")), "country_name").alias("value"))
