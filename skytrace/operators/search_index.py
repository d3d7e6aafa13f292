"""How many live aircraft each typed search shows, without pairing them all.

Matching every search text against every aircraft is a cross product.  The
aircraft are instead indexed by every substring of length 1 to 3 of their
lower-cased callsign and of their icao24.  A search text of up to three
characters matches an aircraft exactly when it equals one of those
substrings (an equi-join); a longer text is joined on its first three
characters and then confirmed with a literal ``contains``.  The result is
exact, and the join only meets aircraft that share a substring with the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 3


def _grams(text: Column, length: int) -> Column:
    """All substrings of ``text`` with exactly ``length`` characters."""
    n = F.length(text)
    return F.when(
        n >= length,
        F.transform(F.sequence(F.lit(1), n - F.lit(length - 1)), lambda i: F.substring(text, i, length)),
    ).otherwise(F.array().cast("array<string>"))


def index(flights: DataFrame) -> DataFrame:
    """``fid, gram, lc, ic, on_ground``: one row per distinct substring (and '')."""
    f = flights.select(
        F.monotonically_increasing_id().alias("fid"),
        F.lower(F.col("callsign")).alias("lc"),
        F.col("icao24").alias("ic"),
        F.col("on_ground"),
    )
    # The empty substring makes the empty search an ordinary match of all.
    parts = [F.array(F.lit(""))]
    for text in (F.col("lc"), F.col("ic")):
        for length in range(1, GRAM + 1):
            parts.append(_grams(text, length))
    grams = F.array_distinct(F.flatten(F.array(*parts)))
    return f.select("fid", "lc", "ic", "on_ground", F.explode(grams).alias("gram"))


def match_counts(flights: DataFrame, texts: DataFrame) -> DataFrame:
    """``p, aircraft, airborne`` for each distinct lower-cased text ``p``.

    ``texts`` holds a column ``p``.  Counts are over the given flights: all of
    them, and those not on the ground.  The empty text matches every flight.
    """
    idx = index(flights)
    queries = texts.select("p").where(F.col("p").isNotNull()).distinct()
    probe = queries.select(
        "p", F.when(F.length("p") <= GRAM, F.col("p")).otherwise(F.substring("p", 1, GRAM)).alias("gram")
    )
    hits = probe.join(idx, "gram").where(
        (F.length("p") <= GRAM) | F.col("lc").contains(F.col("p")) | F.col("ic").contains(F.col("p"))
    )
    per_flight = hits.select("p", "fid", "on_ground").distinct()
    return per_flight.groupBy("p").agg(
        F.count(F.lit(1)).alias("aircraft"),
        F.count(F.when(~F.col("on_ground"), 1)).alias("airborne"),
    )
