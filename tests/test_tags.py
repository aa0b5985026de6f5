"""Tag rules of both dialects on hand-made rows."""

from __future__ import annotations

from adlens.operators import tags as T
from tests.rows import log_frame


def _codes(spark):
    rows = [(i + 1, f"{v}##{c}") for i, (v, c) in enumerate([
        ("1", "D00010001"), ("2", "D00010002"), ("3", "D00010003"), ("4", "D00010004"),
        ("WIFI", "D00020001"), ("4G", "D00020002"), ("3G", "D00020003"), ("2G", "D00020004"),
        ("NETWORKOTHER", "D00020005"), ("移动", "D00030001"), ("联通", "D00030002"), ("电信", "D00030003"),
        ("OPERATOROTHER", "D00030004")])]
    from adlens.operators.dictionaries import load_device_dictionary
    return load_device_dictionary(spark.createDataFrame(rows, "line_no bigint, line string"))


def test_user_ids_both_orders(spark):
    df = log_frame(spark, [dict(imeimd5="x", mac="y")])
    full = T.extract_user_ids(df).first()
    assert full.ids == ["IMEIMD5:X", "MAC:Y"] and full.primary_id == "IMEIMD5:X"
    basic = T.extract_user_ids(df, T.BASIC_ID_ORDER).first()
    assert basic.ids == ["MC:Y", "IMM:X"]
    none = T.extract_user_ids(log_frame(spark, [dict()])).first()
    assert none.ids == [] and none.primary_id is None


def test_full_tags(spark):
    apps = spark.createDataFrame([("A9", "dict")], "appid string, name string")
    areas = spark.createDataFrame([], "geohash string, areas array<string>")
    rows = [dict(imei="i1", client=9, networkmannername="wifi", ispname="x", keywords="tea,tea,,go, ",
                 adspacetype=2, appid="A9", appname=" ", channelid="", sex="0", age="", provincename="P",
                 cityname="\t")]
    got = T.tag_events(log_frame(spark, rows), apps, _codes(spark), areas).first()
    assert got.tags == sorted(["D00010004", "D00020001", "D00030004", "Ktea", "Kgo", "LC2", "APPdict",
                               "SEX男", "PZP"])


def test_basic_tags(spark):
    apps = spark.createDataFrame([], "appid string, name string")
    stops = spark.createDataFrame([("spam",)], "word string")
    areas = spark.createDataFrame([], "geohash string, areas array<string>")
    rows = [dict(mac="m", keywords="go| tea |spam|chocolate|蛋糕蛋糕", adspacetype=3, adspacetypename="full",
                 adplatformproviderid=7, client=2, networkmannername="4g", ispname="电信", device="d")]
    got = T.tag_events_basic(log_frame(spark, rows), apps, stops, areas).first()
    assert got.primary_id == "MC:M"
    assert got.tags == sorted(["Ktea", "K蛋糕蛋糕", "LC03", "LNfull", "CN7",
                               "D00010002", "D00020002", "D00030003", "DNd"])
    slots = log_frame(spark, [dict(mac="m", adspacetype=t) for t in (0, 3, 12, 123)])
    lc = [sorted(x for x in r.tags if x.startswith("LC")) for r in T.tag_events_basic(slots, apps, stops, areas).collect()]
    assert sorted(lc) == sorted([[], ["LC03"], ["LC12"], ["LC123"]])
