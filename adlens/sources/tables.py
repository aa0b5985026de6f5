"""Keyed and dated tables on plain Parquet folders, written as new versions.

Nothing is rewritten in place and nothing is deleted:

* a *keyed table* keeps whole versions ``root/version=N``; readers take the
  highest one, and an upsert writes version N+1 from version N and a batch;
* a *dated table* keeps runs per day, ``root/<day_col>=D/run=R``; a rerun of
  day D adds run R+1 and readers take each day's newest run, so a day is
  replaced without duplicates and other days stay as they are.

Folders are only listed (metadata), never read on the driver.  A single
writer per table is assumed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; [] when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def _committed(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path + "/_SUCCESS")
    return bool(fs.exists(p))


def clustered(df: DataFrame, keys: list[str]) -> DataFrame:
    """Bring the rows of a key together in partitions of even size; adaptive
    execution merges small ones and splits a hot key over several."""
    return df.hint("rebalance", *keys)


# ---------------------------------------------------------------- keyed tables

def _versions(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in list_children(spark, root):
        m = re.fullmatch(r"version=(\d+)", name)
        if m and _committed(spark, f"{root}/{name}"):
            out.append(int(m.group(1)))
    return sorted(out)


def latest_version_path(spark: SparkSession, root: str) -> str | None:
    v = _versions(spark, root)
    return f"{root}/version={v[-1]:08d}" if v else None


def next_version_path(spark: SparkSession, root: str) -> str:
    """Where the next version of the table at ``root`` goes."""
    v = _versions(spark, root)
    nxt = (v[-1] + 1) if v else 1
    # an uncommitted folder of an earlier failed attempt is skipped, not reused
    taken = {n for n in list_children(spark, root)}
    while f"version={nxt:08d}" in taken:
        nxt += 1
    return f"{root}/version={nxt:08d}"


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version of the table at ``root``."""
    path = next_version_path(df.sparkSession, root)
    df.write.mode("errorifexists").parquet(path)
    return path


def read_latest(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame | None:
    """The newest committed version, or an empty frame / None if none exists."""
    path = latest_version_path(spark, root)
    if path is None:
        return spark.createDataFrame([], schema) if schema is not None else None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def require_unique(batch: DataFrame, keys: list[str]) -> None:
    """Raise if any key occurs twice in ``batch``."""
    dup = batch.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
    if dup:
        raise ValueError(f"batch repeats a key of {keys}")


def upsert_keyed(batch: DataFrame, root: str, keys: list[str]) -> str:
    """Every batch row plus every stored row whose key is not in the batch,
    written as a new version.  Applying the same batch again changes nothing."""
    spark = batch.sparkSession
    batch = batch.persist()  # three steps read it
    try:
        require_unique(batch, keys)
        old = read_latest(spark, root, batch.schema)
        fresh = batch.select(*[F.col(k).alias(f"_{k}") for k in keys])
        same = [old[k].eqNullSafe(fresh[f"_{k}"]) for k in keys]
        return write_version(old.join(fresh, same, "left_anti").unionByName(batch), root)
    finally:
        batch.unpersist()


# ---------------------------------------------------------------- dated tables

def _runs(spark: SparkSession, root: str, day_col: str, finished_only: bool = True) -> dict[str, list[int]]:
    """Runs of each stored day.  A run counts as finished once its mark exists
    under ``_finished``, so one that died while writing hides no earlier run."""
    complete = {int(name) for name in list_children(spark, f"{root}/_finished")}
    runs: dict[str, list[int]] = {}
    for day_dir in list_children(spark, root):
        m = re.fullmatch(rf"{re.escape(day_col)}=(.+)", day_dir)
        if not m:
            continue
        for run_dir in list_children(spark, f"{root}/{day_dir}"):
            r = re.fullmatch(r"run=(\d+)", run_dir)
            if r and (int(r.group(1)) in complete or not finished_only):
                runs.setdefault(m.group(1), []).append(int(r.group(1)))
    return runs


def stored_days(spark: SparkSession, root: str, day_col: str) -> list[str]:
    return sorted(_runs(spark, root, day_col))


def write_dated(df: DataFrame, root: str, day_col: str) -> int:
    """Add a run holding every day present in ``df``; returns the run number.

    No shuffle: each task writes its own rows into their day folders.  Landed
    input is already sliced by day, so a task touches few days, and a large
    day is written by as many tasks as read it.
    """
    spark = df.sparkSession
    runs = _runs(spark, root, day_col, finished_only=False)
    run = 1 + max((max(v) for v in runs.values()), default=0)
    (df.withColumn("run", F.lit(run))
       .write.mode("append")
       .partitionBy(day_col, "run")
       .parquet(root))
    fs, mark = _fs(spark, f"{root}/_finished/{run}")
    fs.mkdirs(mark)
    return run


def read_dated(spark: SparkSession, root: str, day_col: str, schema: StructType,
               days: list[str] | None = None) -> DataFrame:
    """Each stored day's newest run, with ``day_col`` as a date column.

    ``schema`` is the data schema without the day column; ``days`` restricts
    the read to those day folders.
    """
    runs = _runs(spark, root, day_col)
    wanted = sorted(runs) if days is None else [d for d in sorted(runs) if d in set(days)]
    full = StructType([*schema.fields, StructField(day_col, DateType()), StructField("run", IntegerType())])
    if not wanted:
        return spark.createDataFrame([], full).drop("run")
    paths = [f"{root}/{day_col}={d}/run={max(runs[d])}" for d in wanted]
    return (spark.read.schema(full).option("basePath", root).parquet(*paths).drop("run"))
