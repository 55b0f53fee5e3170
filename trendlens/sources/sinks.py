"""Writers: the dashboard CSV and the quarantine folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CSV_HEADER = ",Country,Latitude,Longitude,Tokens"


def decimal_text(col: Column) -> Column:
    """Shortest plain decimal text of a coordinate (no exponent, at least one decimal)."""
    s = F.col(col) if isinstance(col, str) else col
    text = s.cast("decimal(20,10)").cast("string")
    trimmed = F.regexp_replace(text, r"0+$", "")
    return F.regexp_replace(trimmed, r"\.$", ".0")


def csv_field(col: str) -> Column:
    """A text as a CSV field, in double quotes only if it holds a comma, a quote or a line break."""
    quoted = F.concat(F.lit('"'), F.replace(F.col(col), F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(F.col(col).rlike('[,"\\r\\n]'), quoted).otherwise(F.col(col))


def dashboard_csv_lines(rows: DataFrame) -> DataFrame:
    """The CSV lines of dashboard rows: header, then one line per row ordered by Country.

    Columns: line_no (0 is the header) and line. The index column is 0-based and unnamed,
    coordinates are plain decimals and text is quoted only where it must be. A dashboard has at most one
    row per country, so the final numbering window is bounded by the dimension's size.
    """
    numbered = rows.withColumn("_i", F.row_number().over(Window.orderBy("Country")) - 1)
    body = numbered.select(
        (F.col("_i") + 1).cast("int").alias("line_no"),
        F.concat_ws(",", F.col("_i").cast("string"), csv_field("Country"),
                    decimal_text("Latitude"), decimal_text("Longitude"), csv_field("Tokens")).alias("line"))
    header = rows.sparkSession.createDataFrame([(0, CSV_HEADER)], "line_no int, line string")
    return header.unionByName(body)


CSV_NAME = "country_tokens.csv"


def write_dashboard_csv(rows: DataFrame, folder: str, name: str = CSV_NAME) -> str:
    """Overwrite ``folder`` with exactly one UTF-8 CSV file, ``name``, holding the dashboard.

    The dashboard has at most one row per country, so it is written by a single task; the
    part file that this write just produced is then given the file name the viewer reads.
    """
    lines = dashboard_csv_lines(rows)
    (lines.repartition(1).sortWithinPartitions("line_no").select("line")
     .write.mode("overwrite").option("lineSep", "\n").text(folder))
    spark = rows.sparkSession
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(folder)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = [st.getPath() for st in fs.listStatus(base) if st.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {folder}, found {len(parts)}")
    fs.rename(parts[0], jvm.org.apache.hadoop.fs.Path(base, name))
    return f"{folder.rstrip('/')}/{name}"


def read_csv_lines(spark, path: str) -> DataFrame:
    """Lines of a CSV file as (line_no, line), in file order."""
    raw = spark.read.option("lineSep", "\n").text(path)
    ordered = raw.withColumn("_o", F.monotonically_increasing_id())
    return ordered.select((F.row_number().over(Window.orderBy("_o")) - 1).cast("int").alias("line_no"),
                          F.col("value").alias("line"))


def write_quarantine(rejected: DataFrame, folder: str) -> None:
    """Write rejected items (with their reason and raw text) as JSON lines."""
    rejected.write.mode("overwrite").json(folder)
