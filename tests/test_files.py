"""Round trips of the text formats: tab-separated UTF-16 exports and the province-to-city lookup file."""

import datetime as dt
import random

from pyspark.sql import types as T

from journey.sources.citylist import cities_containing, province_of_city, read_city_lookup, write_city_lookup
from journey.sources.exports import read_tsv_export, write_tsv_export

def key(row):
    return tuple((v is None, str(v)) for v in row)


# Made-up field contents that delimited text easily changes, then random mixtures of such characters.
ODD_TEXTS = ["", " ", " a ", "\\", "\\N", "\\\\N", "\\\\", "007", '"', '""', '"a"', 'a"b', "a\r\nb", "\r", "\n", "\t", "#x", "null", "\U0001f600", "\ufeff", "，_%0A"]
ODD_TEXTS += ["".join(random.Random(k).choices('\\N"\t\r\n a#\U0001f600', k=6)) for k in range(200)]

SCHEMA = T.StructType(
    [
        T.StructField("cust_id", T.LongType()),
        T.StructField("sex", T.StringType()),
        T.StructField("note", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("day", T.DateType()),
    ]
)


def test_tsv_export_round_trip_is_exact(spark, scratch):
    # Made-up rows for the test: tabs, quotes, line breaks, CJK text and nulls inside fields.
    rows = [
        (1, "男", "plain", 0.25, dt.date(2023, 8, 10)),
        (2, "女", "tab\tinside", None, None),
        (3, None, 'quote " and\nnew line', 1e-9, dt.date(2023, 7, 1)),
        (4, "女", "跟团游，自驾", -3.5, dt.date(2023, 8, 9)),
        (None, "", None, 0.0, dt.date(2023, 8, 9)),
        *[(k, "x", text, 1.0, None) for k, text in enumerate(ODD_TEXTS)],
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    path = f"{scratch}/export"
    write_tsv_export(df, path)
    back = read_tsv_export(spark, path, SCHEMA)
    got = sorted((tuple(r) for r in back.collect()), key=key)
    assert got == sorted(rows, key=key)


def test_cities_that_contain_a_name(spark):
    # Made-up names: parts at the start, in the middle and at the end, odd characters, upper case.
    cities = ["Neustadt am See", "Neustadt", "Alt-Neustadt", "neustadt", "a", "", "ab%", "呼和浩特", "ß🙂x"]
    names = ["Neustadt", "stadt", "See", "a", "", "b%", "和浩", "🙂", "Ort", " See", "Neustadt am See!"]
    known = spark.createDataFrame([(c, p) for c in cities for p in ("one", "two")] * 2, "city string, province string")
    got = cities_containing(spark.createDataFrame([(n,) for n in names * 2], "city string"), known).collect()
    assert sorted(map(tuple, got)) == sorted((n, c, p) for n in names if n for c in cities if n in c for p in ("one", "two"))


def test_city_lookup_file_round_trip(spark, scratch):
    # Made-up lookup for the test, including a province with one city and cities ending in 市.
    rows = [("江苏省", "南京", 0), ("江苏省", "无锡", 1), ("江苏省", "苏州", 2), ("北京市", "北京", 0), ("浙江省", "杭州市", 0)]
    lookup = spark.createDataFrame(rows, "province string, city string, position int")
    path = f"{scratch}/lookup"
    write_city_lookup(lookup, path)
    back = read_city_lookup(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)

    # Made-up names that hold the file's own separators.
    odd = [("a_b%", x, 0) for x in ["x，y", "x\ny", "\r", "%0A", "_", "%25", ""]]
    write_city_lookup(spark.createDataFrame(odd, lookup.schema), f"{scratch}/odd")
    assert {r[:2] for r in map(tuple, read_city_lookup(spark, f"{scratch}/odd").collect())} == {r[:2] for r in odd}

    # Names are compared as they are: what is left of 津市 is not the city 津.
    people = spark.createDataFrame([(1, "无锡"), (2, "杭州市"), (3, "杭州"), (4, None)], "cust_id int, city string")
    got = {r["cust_id"]: r["province"] for r in province_of_city(people, back).collect()}
    assert got == {1: "江苏省", 2: "浙江省"}
