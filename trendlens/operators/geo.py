"""Attaching country coordinates by name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.session import broadcast_if_small


def geo_join(df: DataFrame, countries: DataFrame, name_col: str = "country") -> DataFrame:
    """Add ``Latitude`` and ``Longitude`` (doubles) by exact country name.

    The job fails, naming the country, when a name is missing from the dimension, is
    present twice, or has a NULL coordinate. The check is a column expression evaluated
    on the executors, so no rows travel to the driver.
    """
    dim = broadcast_if_small(
        countries.groupBy(F.col("country_name").alias("_name"))
        .agg(F.count(F.lit(1)).alias("_n"),
             F.first("latitude").alias("_lat"), F.first("longitude").alias("_lon")))
    joined = df.join(dim, df[name_col] == dim["_name"], "left")
    name = F.coalesce(F.col(name_col), F.lit("NULL"))
    check = (F.when(F.col("_n").isNull(),
                    F.raise_error(F.concat(F.lit("country missing from countries: "), name)))
             .when(F.col("_n") > 1,
                   F.raise_error(F.concat(F.lit("country present twice in countries: "), name)))
             .when(F.col("_lat").isNull() | F.col("_lon").isNull(),
                   F.raise_error(F.concat(F.lit("country without coordinates: "), name))))
    return (joined.withColumn("_check", check)
            .withColumn("Latitude", F.when(F.col("_check").isNull(), F.col("_lat").cast("double")))
            .withColumn("Longitude", F.col("_lon").cast("double"))
            .drop("_name", "_n", "_lat", "_lon", "_check"))
