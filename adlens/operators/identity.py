"""Linking device ids into users.

Connected components use the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):
O(log n) rounds of aggregations and joins instead of one round per hop of
the graph's diameter.  Each round's edges are checkpointed to the shared
checkpoint folder, so lineage stays short and a lost executor recomputes one
round at most.  A component is labelled by its smallest id (binary order).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.session import checkpoint_dir

MAX_ROUNDS = 100
#: An id with more edges is a hub and never meets its edges in one task.  Beyond
#: ``MOST_HUBS`` times as many edges the bound rises, so hubs stay that few.
HUB_EDGES, MOST_HUBS = 100_000, 10_000
#: Values that devices send in place of a real id; they say nothing about who it is.
PLACEHOLDER_IDS = ("IDFA:00000000-0000-0000-0000-000000000000", "MAC:02:00:00:00:00:00")


def _norm(df: DataFrame, x: str, y: str) -> DataFrame:
    return (df.select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
              .where(F.col("a") != F.col("b")).distinct())


def _with_least(rows: DataFrame, key: str, value: str, edges: int, hub_edges: int) -> DataFrame:
    """Add ``m``, the smallest ``value`` among the rows of the same ``key``.

    One shuffle brings a key's rows together.  The few hubs' smallest values are
    broadcast instead, and their rows are spread over many tasks.
    """
    if edges <= hub_edges:
        return rows.withColumn("m", F.min(value).over(Window.partitionBy(key)))
    counts = rows.groupBy(key).agg(F.min(value).alias("_m"), F.count(F.lit(1)).alias("_n"))
    hubs = counts.where(F.col("_n") > max(hub_edges, edges // MOST_HUBS)).select(F.col(key).alias("_hub"), "_m")
    marked = rows.join(F.broadcast(hubs), F.col(key) == F.col("_hub"), "left").withColumn(
        "_part", F.when(F.col("_hub").isNotNull(), F.xxhash64(value)))
    least = F.min(value).over(Window.partitionBy(key, "_part"))
    return marked.withColumn("m", F.coalesce(F.col("_m"), least)).select(*rows.columns, "m")


def _large_star(e: DataFrame, edges: int, hub_edges: int) -> DataFrame:
    ends = F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")), F.struct(F.col("b").alias("u"), F.col("a").alias("v")))
    near = _with_least(e.select(F.inline(ends)), "u", "v", edges, hub_edges).where(F.col("v") > F.col("u"))
    return _norm(near.select("v", F.least("m", "u").alias("m")), "v", "m")


def _small_star(e: DataFrame, edges: int, hub_edges: int) -> DataFrame:
    out = _with_least(e, "b", "a", edges, hub_edges).select(F.explode(F.array("a", "b")).alias("x"), "m")
    return _norm(out, "x", "m")


def _edge_stats(e: DataFrame) -> tuple:
    row = e.agg(F.count(F.lit(1)).alias("n"),
                F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
    return (row["n"], row["h"])


def connected_components(edges: DataFrame, vertices: DataFrame | None = None,
                         src: str = "src", dst: str = "dst", max_rounds: int = MAX_ROUNDS,
                         hub_edges: int = HUB_EDGES) -> DataFrame:
    """``(id, component)`` for every vertex; component = smallest id linked to it.

    ``edges`` are undirected pairs; ``vertices`` (column ``id``) adds ids that
    may have no edge.  Raises if ``max_rounds`` pass without convergence; the
    rounds grow with the logarithm of the ids, so 100 suffice for any table.
    An id with more than ``hub_edges`` edges is spread over many tasks.
    """
    checkpoint_dir(edges.sparkSession)
    e = _norm(edges, src, dst).checkpoint(eager=True)
    stats = _edge_stats(e)
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(e, 2 * stats[0], hub_edges), 2 * stats[0], hub_edges).checkpoint(eager=True)
        nxt_stats = _edge_stats(nxt)
        # cheap test first (count and hash sum); the exact set test only then
        same = nxt_stats == stats and nxt.subtract(e).limit(1).count() == 0
        e, stats = nxt, nxt_stats
        if same:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # converged edges are stars (component min, member)
    labels = e.select(F.col("b").alias("id"), F.col("a").alias("component")).unionByName(
        e.select(F.col("a").alias("id"), F.col("a").alias("component"))).distinct()
    if vertices is not None:
        lone = vertices.select("id").distinct().join(labels.select("id"), "id", "left_anti")
        labels = labels.unionByName(lone.select("id", F.col("id").alias("component")))
    return labels


def id_pairs(rows: DataFrame, ids: str = "ids") -> DataFrame:
    """Each row's first id (``src``) with every id of the row (``dst``), itself
    included: a star per row connects all of the row's ids."""
    return rows.select(F.get(F.col(ids), 0).alias("src"), F.explode(F.col(ids)).alias("dst"))


def _code(id_: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(id_))


def _coded(ids: DataFrame) -> tuple[DataFrame, int, int]:
    """The distinct ``ids`` with a 64-bit ``code`` each, the codes' seed and the
    number of ids.  The first seed is taken that gives no two ids the same code."""
    ids = ids.distinct().checkpoint(eager=True)
    seed = 0
    while True:
        coded = ids.withColumn("code", _code("id", seed))
        most, n = coded.groupBy("code").count().agg(F.max("count"), F.sum("count")).first()
        if (most or 0) <= 1:
            return coded, seed, n or 0
        seed += 1


def link_ids(pairs: DataFrame, hub_edges: int = HUB_EDGES) -> DataFrame:
    """``(id, profile_id)`` of every id in the pairs ``src``, ``dst``; the profile
    is named by its smallest id.  An id without a link is paired with itself.

    The rounds run on 64-bit codes of the ids, which shuffle and compare faster
    than their texts.
    """
    checkpoint_dir(pairs.sparkSession)
    pairs = pairs.select("src", "dst").distinct().checkpoint(eager=True)
    coded, seed, n = _coded(pairs.select(F.explode(F.array("src", "dst")).alias("id")))
    edges = pairs.where(F.col("src") != F.col("dst")).select(_code("src", seed).alias("src"), _code("dst", seed).alias("dst"))
    found = connected_components(edges, hub_edges=hub_edges).select(F.col("id").alias("code"), "component")
    members = coded.join(found, "code", "left").select("id", F.coalesce("component", "code").alias("component"))
    return _with_least(members, "component", "id", n, hub_edges).select("id", F.col("m").alias("profile_id"))


def resolve_identities(rows: DataFrame, ids: str = "ids") -> DataFrame:
    """``(id, profile_id)`` for each distinct id of the rows' id lists."""
    return link_ids(id_pairs(rows, ids))


def without_placeholders(rows: DataFrame, ignored: tuple[str, ...] = PLACEHOLDER_IDS) -> DataFrame:
    """The rows with ``ids`` cleared of ``ignored`` and empty ids."""
    return rows.withColumn("ids", F.array_except("ids", F.array(*[F.lit(i) for i in (*ignored, "")])))


def linked_users(log_ids: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """``(id, profile_id)`` of every id, linked by the id lists of log rows and of
    stored profiles; call ``without_placeholders`` on both first."""
    return link_ids(id_pairs(log_ids).unionByName(id_pairs(stored_ids)))


def identity_members(log_ids: DataFrame, users: DataFrame, day: str = "log_day") -> DataFrame:
    """Each user's ids that occur in the log, ascending, with the number of rows
    that list them and the first and last ``day``.

    Ids known from stored profiles alone link others but aren't listed.
    """
    activity = log_ids.select(F.explode("ids").alias("id"), day).groupBy("id").agg(
        F.count(F.lit(1)).alias("events"), F.min(day).alias("first_day"), F.max(day).alias("last_day"))
    member = F.struct("id", "events", "first_day", "last_day")
    return activity.join(users, "id").groupBy("profile_id").agg(F.sort_array(F.collect_list(member)).alias("members"))


def resolve_identities_primary(rows: DataFrame) -> DataFrame:
    """Distinct (primary_id, id) pairs: profiles keyed by each row's first id."""
    return (rows.select(F.col("primary_id").alias("profile_id"), F.explode("ids").alias("id"))
                .distinct())


def rows_per_profile(rows: DataFrame, mapping: DataFrame) -> DataFrame:
    """Rows per profile: counted per primary id first, then mapped."""
    per_id = rows.groupBy("primary_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return (per_id.join(mapping, per_id["primary_id"] == mapping["id"])
                  .groupBy("profile_id").agg(F.sum("n_rows").cast("bigint").alias("n_rows")))


def identity_groups(rows: DataFrame, mapping: DataFrame) -> DataFrame:
    """Members (sorted), member count and row count of every profile."""
    members = mapping.groupBy("profile_id").agg(
        F.sort_array(F.collect_list("id")).alias("members"), F.count(F.lit(1)).alias("n_ids"))
    return (members.join(rows_per_profile(rows, mapping), "profile_id", "left")
                   .select("profile_id", "members", "n_ids",
                           F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows")))


def component_sizes(rows: DataFrame, mapping: DataFrame) -> DataFrame:
    """How many profiles have n ids, and their rows; no member lists built."""
    sizes = mapping.groupBy("profile_id").agg(F.count(F.lit(1)).alias("n_ids"))
    j = sizes.join(rows_per_profile(rows, mapping), "profile_id", "left")
    return j.groupBy("n_ids").agg(F.count(F.lit(1)).alias("profiles"),
                                  F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("rows"))


def hub_ids(rows: DataFrame, min_linked: int = 100) -> DataFrame:
    """Ids sharing a row with at least ``min_linked`` distinct other ids.

    A row holds at most fifteen ids, so the pairs of one row are bounded;
    identical id lists are merged (with their row counts) before pairing.
    """
    lists = rows.groupBy("ids").agg(F.count(F.lit(1)).alias("_n"))
    per_id = lists.select(F.explode("ids").alias("id"), "_n")
    counts = per_id.groupBy("id").agg(F.sum("_n").cast("bigint").alias("rows"))
    pairs = (lists.select(F.explode("ids").alias("id"), "ids")
                  .select("id", F.explode("ids").alias("other")).where(F.col("id") != F.col("other"))
                  .distinct())
    linked = pairs.groupBy("id").agg(F.count(F.lit(1)).alias("linked")).where(F.col("linked") >= min_linked)
    return linked.join(counts, "id").select("id", F.col("linked").cast("bigint"), "rows")
