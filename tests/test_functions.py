"""Column functions on small hand-made rows, including odd ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from adlens.functions.geohash import add_geohash
from adlens.functions.ip import ip_number
from adlens.functions.text import parse_double, parse_long, split_drop_trailing
from adlens.operators.enrich import split_province_city


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_ip_number(spark):
    ips = ["61.237.126.185", "255.255.255.255", "1.2.3", "300.1.1.1", " 10.0.0.1", "", "0.0.0.0",
           "010.1.1.1", "1.2.3.4\n", "1.2.3.4.5", "a.b.c.d"]
    got = _one(spark, [(i,) for i in ips], "ip string", ip_number(F.col("ip")))
    assert got == [1038974649, 4294967295, None, None, None, None, 0, 167837953, None, None, None]


def test_geohash_examples_and_bisection(spark):
    pts = [(39.991957, 116.310003), (45.0, 90.0), (90.0, 180.0), (-90.0, -180.0), (0.0, 0.0),
           (22.5, -112.5), (-33.8688, 151.2093)]
    df = add_geohash(spark.createDataFrame(pts, "lat double, lon double"), "lat", "lon")
    got = [r.geohash for r in df.collect()]

    def bisect(lat, lon, n=8):
        alphabet = "0123456789bcdefghjkmnpqrstuvwxyz"
        lo = [-180.0, -90.0]
        hi = [180.0, 90.0]
        bits = []
        for i in range(5 * n):
            axis = 0 if i % 2 == 0 else 1
            v = lon if axis == 0 else lat
            mid = (lo[axis] + hi[axis]) / 2
            if v >= mid:
                bits.append(1)
                lo[axis] = mid
            else:
                bits.append(0)
                hi[axis] = mid
        return "".join(alphabet[int("".join(map(str, bits[5 * c:5 * c + 5])), 2)] for c in range(n))

    assert got[:3] == ["wx4ew8q6", "y0000000", "zzzzzzzz"]
    # the maxima stay in the top cell; bisection agrees elsewhere
    assert got[3:] == [bisect(lat, lon) for lat, lon in pts[3:]]


def test_parse_fields(spark):
    vals = ["7", "", "x", "1.5", " 1", "2147483648", "-3", "+4", "99999999999999999999"]
    got = _one(spark, [(v,) for v in vals], "v string", parse_long(F.col("v")))
    assert got == [7, 0, 0, 0, 1, 2147483648, -3, 4, 0]
    dvals = ["1.5", "abc", "NaN", "1e3", "", " 2 ", "Infinity", ".5", "1d"]
    got = _one(spark, [(v,) for v in dvals], "v string", parse_double(F.col("v")))
    assert got[:2] == [1.5, 0.0] and got[2] != got[2] and got[3:] == [1000.0, 0.0, 2.0, float("inf"), 0.5, 0.0]


def test_split_drop_trailing(spark):
    vals = ["a##b##", "##", "a####b", "", "a"]
    got = _one(spark, [(v,) for v in vals], "v string", split_drop_trailing(F.col("v"), "##"))
    assert got == [["a", "b"], [], ["a", "", "b"], [], ["a"]]


def test_split_province_city(spark):
    rows = [("山东省青岛市",), ("北京市",), ("吉林省",), ("",), ("省",), ("内蒙古包头市",)]
    df = split_province_city(spark.createDataFrame(rows, "place string"))
    got = [(r.provincename, r.cityname) for r in df.collect()]
    assert got == [("山东省", "青岛市"), ("北京市", "北京市"), ("吉林省", "吉林省"), ("", ""), ("省", "省"),
                   ("内蒙古包头市", "内蒙古包头市")]
