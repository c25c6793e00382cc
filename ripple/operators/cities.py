"""City names of the incident log and their usual spelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripple.functions import strip

#: Names with fewer characters match only if they are equal but for case.
SHORTEST = 5


def incidents_by_city(incidents: DataFrame) -> DataFrame:
    """``country, city, incidents``: stripped names that aren't blank, each incident id once."""
    named = F.struct(strip(F.col("country")).alias("country"), strip(F.col("city")).alias("city"))
    once = incidents.groupBy("incident_id").agg(F.max(named).alias("at")).where("at.city != ''")
    return once.groupBy("at.country", "at.city").agg(F.count(F.lit(1)).alias("incidents"))


def _without_one(name: Column) -> Column:
    """All texts that ``name`` becomes when one character is left out."""
    places = F.sequence(F.lit(1), F.length(name))
    return F.transform(places, lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether one insertion, deletion or replacement, or a swap of neighbours, turns ``a`` into ``b``."""
    swapped = F.exists(
        F.sequence(F.lit(1), F.length(a) - 1),
        lambda i: F.concat(
            F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
            F.substring(a, i + 2, F.length(a)),
        ) == b,
    )
    return (F.levenshtein(a, b) == 1) | ((F.length(a) == F.length(b)) & (F.levenshtein(a, b) == 2) & swapped)


def usual_spellings(incidents: DataFrame) -> DataFrame:
    """``country, city, incidents, usual_city`` of each spelling of a city.

    The usual spelling is, of those that match and have more incidents, the one
    with the most; the first by code points on a tie.  Spellings match within a country
    if they are equal but for case or, unless short, one edit apart.

    Names one edit apart become equal when one character is left out of
    each.  So every name is filed under itself and under all it becomes, and only
    names filed together are compared.
    """
    cities = incidents_by_city(incidents).withColumn("name", F.lower("city"))
    long_enough = F.length("name") >= SHORTEST
    keys = F.array_distinct(F.concat(F.array("name"), F.when(long_enough, _without_one(F.col("name"))).otherwise(F.array().cast("array<string>"))))
    filed = cities.withColumn("key", F.explode(keys))
    a, b = F.col("rare.name"), F.col("usual.name")
    matches = (a == b) | ((F.length(a) >= SHORTEST) & (F.length(b) >= SHORTEST) & one_edit_apart(a, b))
    pairs = filed.alias("rare").join(
        filed.alias("usual"),
        (F.col("rare.country") == F.col("usual.country")) & (F.col("rare.key") == F.col("usual.key"))
        & (F.col("rare.incidents") < F.col("usual.incidents")) & matches,
    )
    best = F.min(F.struct((-F.col("usual.incidents")).alias("n"), F.col("usual.city").alias("city")))["city"]
    found = pairs.groupBy(F.col("rare.country").alias("country"), F.col("rare.city").alias("city")).agg(best.alias("usual_city"))
    return cities.join(found, ["country", "city"], "left").select(
        "country", "city", "incidents", F.coalesce("usual_city", "city").alias("usual_city")
    )
