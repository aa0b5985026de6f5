"""Importing raw text files that the test writes, plain and compressed."""

from __future__ import annotations

import bz2
import os
import tempfile

from adlens.plans.imports import import_raw_files
from adlens.schema import DELIMITED_FIELDS
from adlens.sources import logs
from adlens.sources import tables as store


def _line(session: str, app: str, name: str, last: str = "3") -> str:
    values = {"sessionid": session, "appid": app, "appname": name, "mediatype": last, "winprice": "1e3", "provincename": "山东省"}
    return ",".join(values.get(field, "") for field, _ in DELIMITED_FIELDS)


LINES = [_line("a", "A1", " 名 "), _line("b", "A1", ""), _line("b", "A1", ""), _line("c", "A9", "", ""), "", "short,line",
         _line("d", "A2", "x") + ",more", _line("e\r" + "f", "A2", "")]


def _write(folder: str, name: str, lines: list[str]) -> str:
    path, data = os.path.join(folder, name), "".join(line + "\n" for line in lines).encode()
    with open(path, "wb") as out:
        out.write(bz2.compress(data) if name.endswith(".bz2") else data)
    return path


def _import(spark, files: dict[str, list[str]], ending: str):
    base = tempfile.mkdtemp(dir=os.path.dirname(spark.conf.get("spark.adlens.workDir")))
    os.mkdir(f"{base}/log")
    for name, lines in files.items():
        _write(f"{base}/log", name, lines)
    apps = _write(base, f"apps{ending}", ["A1##first", "# A1##", "A1##later##third", "A2", "A2##", "A3##  three "])
    devices = _write(base, f"devices{ending}", ["1##D00010001", "WIFI##D00020001"])
    stops = _write(base, f"stops{ending}", ["的", " 的", "", "的"])
    return base, import_raw_files(spark, f"{base}/log", apps, devices, stops, f"{base}/out")


def test_mixed_files_give_the_same_log(spark):
    shown = ["sessionid", "appid", "app_name", "winprice", "mediatype"]
    base, mixed = _import(spark, {"1.txt": LINES[:3], "2.txt.bz2": LINES[3:5], "3.bz2": LINES[5:]}, ".txt")
    one = _import(spark, {"all.bz2": LINES[::-1]}, ".bz2")[1]
    got = sorted(map(str, mixed.select(*shown).collect()))
    assert got == sorted(map(str, one.select(*shown).collect()))
    want = [("a", "A1", " 名 ", 3), ("b", "A1", "later", 3), ("b", "A1", "later", 3), ("c", "A9", None, 0), ("d", "A2", "x", 3), ("f", "A2", None, 3)]
    assert sorted((r.sessionid, r.appid, r.app_name, r.mediatype) for r in mixed.collect()) == want
    assert {r.winprice for r in mixed.collect()} == {1000.0}
    assert len(logs.scan_partitioned_log(spark, f"{base}/out/log").columns) == len(DELIMITED_FIELDS)
    assert {r.word for r in store.read_latest(spark, f"{base}/out/stop_words").collect()} == {"的", " 的", ""}
    assert store.read_latest(spark, f"{base}/out/devices").count() == 2


def test_line_numbers_follow_the_file(spark):
    folder = tempfile.mkdtemp(dir=os.path.dirname(spark.conf.get("spark.adlens.workDir")))
    path, before = _write(folder, "many.txt", [str(i) for i in range(20_000)]), spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        lines = logs.read_ordered_lines(spark, path)
        assert lines.rdd.getNumPartitions() > 3
        assert [int(r.line) for r in lines.orderBy("line_no").collect()] == list(range(20_000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
