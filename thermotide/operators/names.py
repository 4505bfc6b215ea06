"""Fuzzy-match misspelled city names against the catalog."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    isnotnull,
    pandas_udf,
    struct,
    when,
)


def normalize_name(name: str) -> Column:
    """NFC-normalize, trim and lowercase a name column. Uses a UDF because Spark lacks NFC."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    @pandas_udf("string")
    def normalize_udf(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.strip(" ").str.lower()

    return normalize_udf(name)


def _patterns(cities: DataFrame) -> DataFrame:
    """Explode each name into an exact pattern and all of its single-wildcard patterns.

    The wildcard replaces a character or is inserted next to one, and a pattern is the text to its
    ``left`` and ``right``. Two normalized names share a pattern with ``edits`` 0 if they are equal,
    and one with ``edits`` 1 if their edit distance is at most 1.
    """
    return (
        cities.withColumn("name", normalize_name("city"))
        # Even positions are insertions, odd positions are substitutions, and -1 means no wildcard.
        .withColumn(
            "place", explode(expr("sequence(-1, 2 * length(name))"))
        ).selectExpr(
            *cities.columns,
            "if(place < 0, 0, 1) AS edits",
            "if(place < 0, '', left(name, place div 2)) AS left",
            "substr(name, (place + 3) div 2) AS right",
        )
    )


def match_city_names(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match each city name missing from the catalog to a catalog name within edit distance 1.

    Joining on patterns avoids pairwise comparison. Each pattern keeps only the catalog name that
    sorts first, so the cost is linear in the total length of the distinct names, however similar
    they are.
    """
    join_keys = ["edits", "left", "right"]
    catalog_cities = catalog.select("city")
    reading_counts = readings.groupBy("city").agg(count("*").alias("readings"))
    unmatched_cities = reading_counts.join(catalog_cities, "city", "anti")
    catalog_patterns = (
        _patterns(catalog_cities)
        .groupBy(*join_keys)
        .agg(F.min("city").alias("catalog_city"))
    )
    match = when(isnotnull("catalog_city"), struct("edits", "catalog_city"))
    return (
        _patterns(unmatched_cities)
        .join(catalog_patterns, join_keys, "left")
        .groupBy("city", "readings")
        .agg(F.min(match).alias("nearest"))
        .select("city", "readings", "nearest.catalog_city", "nearest.edits")
    )
