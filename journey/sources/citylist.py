"""Parse a province-to-city list published as a script-wrapped JSON object into a flat lookup.

The file holds ``var <name> = { province: { city: {...}, ... }, ... }``. A municipality is stored one
level deeper (its only key is its own name, and its cities sit below that key); both shapes are
handled. A single document is read whole by one task. A long list can be published as one such object a line, which
are parsed in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


NESTED = T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType()))
INNER = T.MapType(T.StringType(), T.StringType())


def parse_city_script(spark: SparkSession, path: str, by_line: bool = False) -> DataFrame:
    """(province, city) rows of the published list, in file order within a province; ``by_line``: one object a line."""
    text = spark.read.text(path, wholetext=not by_line)
    body = F.regexp_extract(F.col("value"), r"(?s)^[^{]*(\{.*\})[^}]*$", 1)
    provinces = text.select(F.explode(F.from_json(body, NESTED)).alias("province", "cities"))
    deeper = (F.size(F.col("cities")) == 1) & F.col("cities")[F.col("province")].isNotNull()
    cities = F.when(deeper, F.map_keys(F.from_json(F.col("cities")[F.col("province")], INNER))).otherwise(
        F.map_keys(F.col("cities"))
    )
    return provinces.select("province", F.posexplode(cities).alias("position", "city")).select(
        "province", "city", "position"
    )


def canonical_provinces(lookup: DataFrame, names: DataFrame) -> DataFrame:
    """Replace short province names by full names from a (short, full) table; unknown names stay."""
    return lookup.join(names, lookup["province"] == names["short"], "left").select(
        F.coalesce(names["full"], lookup["province"]).alias("province"), "city", "position"
    )


# Separators of the lookup text file: province and cities, and city from city (a full-width comma).
PROVINCE_SEP = "_"
CITY_SEP = "，"
# How names write the characters that would break a line of the lookup file apart. The percent sign comes first.
ESCAPES = (("%", "%25"), (PROVINCE_SEP, "%5F"), (CITY_SEP, "%EF%BC%8C"), ("\n", "%0A"), ("\r", "%0D"))


def _escaped(name):
    for char, code in ESCAPES:
        name = F.replace(name, F.lit(char), F.lit(code))
    return name


def _plain(name):
    for char, code in reversed(ESCAPES):
        name = F.replace(name, F.lit(code), F.lit(char))
    return name


def write_city_lookup(lookup: DataFrame, path: str) -> None:
    """Write (province, city, position) rows as text, one line ``province_city1，city2…`` per province."""
    lines = lookup.groupBy("province").agg(
        F.array_sort(F.collect_list(F.struct("position", "city"))).alias("cities")
    )
    text = F.concat(_escaped(F.col("province")), F.lit(PROVINCE_SEP), F.array_join(F.transform("cities.city", _escaped), CITY_SEP))
    lines.select(text.alias("value")).write.mode("overwrite").text(path)


def read_city_lookup(spark: SparkSession, path: str) -> DataFrame:
    """(province, city, position) rows from a lookup text file written by ``write_city_lookup``."""
    parts = F.split(F.col("value"), PROVINCE_SEP, 2)
    lines = spark.read.text(path, lineSep="\n").where(F.col("value").contains(PROVINCE_SEP))
    return lines.select(
        _plain(parts.getItem(0)).alias("province"), F.posexplode(F.split(parts.getItem(1), CITY_SEP)).alias("position", "city")
    ).select("province", _plain(F.col("city")).alias("city"), "position")


def province_of_city(cities: DataFrame, lookup: DataFrame, city_col: str = "city", how: str = "inner") -> DataFrame:
    """Attach the province of each row's city, compared as a whole; the smallest name if several list it.

    Rows whose city is not listed are dropped, or have a null province with ``how="left"``.
    """
    names = lookup.groupBy(F.col("city").alias("_city")).agg(F.min("province").alias("province"))
    return cities.withColumn("_city", F.col(city_col)).join(names, "_city", how).drop("_city")


def cities_containing(names: DataFrame, lookup: DataFrame, group: int = 3) -> DataFrame:
    """``city, known_city, province``: each name with every listed city whose name contains it, characters in a row.

    A city that contains a name holds the name's first ``group`` characters, or all of a shorter one. So the lookup is
    indexed by its letter groups, and a name is compared only with cities that share one. Characters are compared as
    they are. An empty name is part of no city.
    """
    places = lambda n: F.transform(F.sequence(F.lit(1), F.length("known_city")), lambda i: F.substring(F.col("known_city"), i, F.lit(n)))
    groups = F.array_distinct(F.flatten(F.array(*[places(n) for n in range(1, group + 1)])))
    known = lookup.select(F.col("city").alias("known_city"), "province").distinct().where("known_city != ''")
    index = known.withColumn("letters", F.explode(groups))
    asked = names.select("city").distinct().where("city != ''").withColumn("letters", F.substring("city", 1, group))
    return asked.join(index, "letters").where(F.contains("known_city", "city")).select("city", "known_city", "province")
