"""Audience profiles: weighted tags per user, merged with decayed history.

Profiles are held long: ``(profile_id, tag, weight)`` plus ``(profile_id, id)``
pairs.  The stored text form ``(k,v)(k,v)...`` is only an import and export
format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.nested import let
from adlens.operators.identity import id_pairs, link_ids
from adlens.operators.joins import left_lookup

DECAY = 0.92
# A weight: decimal or exponent form.
WEIGHT_RE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


# ------------------------------------------------------------ text form

def _items(text: Column) -> Column:
    """Items of '(x,y)(x,y)...': one leading '(' and one trailing ')' dropped,
    split on ')('; empty text gives no items."""
    inner = F.regexp_replace(F.regexp_replace(text, r"^\(", ""), r"\)$", "")
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"\)\(", -1))


def _pair(item: Column) -> Column:
    """struct(k, v_text, ok): k before the last comma, v after it."""
    has = F.instr(item, ",") > 0
    k = F.regexp_extract(item, r"^(.*),[^,]*$", 1)
    v = F.regexp_extract(item, r",([^,]*)$", 1)
    return F.struct(k.alias("k"), v.alias("v"), has.alias("has_comma"))


def _tag_entries(tags_text: Column) -> Column:
    """Parsed tag items (k, w); unreadable items dropped; the later of a
    repeated tag wins."""
    pairs = F.transform(_items(tags_text), _pair)
    good = F.filter(pairs, lambda p: p["has_comma"] & p["v"].rlike(WEIGHT_RE))
    entries = F.transform(good, lambda p: F.struct(p["k"].alias("k"), p["v"].cast("double").alias("w")))
    # in order of tag and place, the last of each tag stands before another tag
    placed = F.array_sort(F.transform(entries, lambda e, i: F.struct(e["k"].alias("k"), i.alias("i"), e["w"].alias("w"))))
    last = let(placed, lambda p: F.filter(p, lambda e, i: ~F.coalesce(F.get(p, i + 1)["k"] == e["k"], F.lit(False))))
    return F.transform(last, lambda e: F.struct(e["k"].alias("key"), e["w"].alias("value")))


def decode_profiles(stored: DataFrame) -> DataFrame:
    """``(profile_id, snapshot_day, ids, tags map)`` from stored text."""
    id_items = F.transform(F.filter(F.transform(_items(F.col("userids")), _pair), lambda p: p["has_comma"]),
                           lambda p: p["k"])
    return stored.select(
        F.get(id_items, 0).alias("profile_id"), "snapshot_day",
        id_items.alias("ids"),
        F.map_from_entries(_tag_entries(F.col("tags"))).alias("tags"))


def profile_history_rejects(stored: DataFrame) -> DataFrame:
    """Stored rows with skipped tag items or empty tags text."""
    pairs = F.transform(_items(F.col("tags")), _pair)
    bad = F.size(F.filter(pairs, lambda p: ~(p["has_comma"] & p["v"].rlike(WEIGHT_RE))))
    return (stored.select("userids", bad.cast("bigint").alias("bad_items"),
                          (F.col("tags") == "").alias("empty_tags"))
                  .where((F.col("bad_items") > 0) | F.col("empty_tags")))


def drop_expired(merged: DataFrame, pairs: DataFrame, floor: float) -> tuple[DataFrame, DataFrame]:
    """Tags whose weight is at least ``floor`` (within 1e-9), and the ids of the
    profiles that still have one."""
    alive = merged.where(F.col("weight") >= floor - 1e-9)
    return alive, pairs.join(alive.select("profile_id").distinct(), "profile_id", "left_semi")


def long_tags(decoded: DataFrame) -> DataFrame:
    return decoded.select("profile_id", "snapshot_day", F.explode("tags").alias("tag", "weight"))


def long_ids(decoded: DataFrame) -> DataFrame:
    return decoded.select("profile_id", "snapshot_day", F.explode("ids").alias("id"))


def decay_profiles(tags_long: DataFrame, day: str, coeff: float = DECAY) -> DataFrame:
    """weight × coeff^(day − snapshot_day); nothing expires."""
    days = F.datediff(F.lit(day).cast("date"), F.col("snapshot_day"))
    return tags_long.select("profile_id", "tag",
                            (F.col("weight") * F.pow(F.lit(coeff), days)).alias("weight"))


def encode_profiles(tags_long: DataFrame, ids_long: DataFrame) -> DataFrame:
    """Stored text: '(profile_id,0)' then the other ids ascending; tags as
    '(tag,weight)' ascending by tag with six decimals.  Fails on ')(' in a
    value, which the text form cannot carry."""
    bad = (ids_long.where(F.col("id").contains(")(")).limit(1).count()
           + tags_long.where(F.col("tag").contains(")(")).limit(1).count())
    if bad:
        raise ValueError("an id or tag contains ')(' and cannot be encoded")
    others = ids_long.where(F.col("id") != F.col("profile_id")).groupBy("profile_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("id")),
                                 lambda i: F.concat(F.lit("("), i, F.lit(",0)"))), "").alias("_ids"))
    tags = tags_long.groupBy("profile_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("tag", "weight"))),
                                 lambda s: F.concat(F.lit("("), s["tag"], F.lit(","),
                                                    F.format_string("%.6f", s["weight"]), F.lit(")"))),
                     "").alias("tags"))
    keys = ids_long.select("profile_id").unionByName(tags_long.select("profile_id")).distinct()
    j = keys.join(others, "profile_id", "left").join(tags, "profile_id", "left")
    return j.select(F.concat(F.lit("("), F.col("profile_id"), F.lit(",0)"),
                             F.coalesce(F.col("_ids"), F.lit(""))).alias("userids"),
                    F.coalesce(F.col("tags"), F.lit("")).alias("tags"))


# ------------------------------------------------------------ aggregation

def tag_counts_by_id(tagged: DataFrame, key: str = "primary_id") -> DataFrame:
    """(``key``, tag, n): how many rows of each id carry each tag."""
    return (tagged.select(key, F.explode("tags").alias("tag"))
                  .groupBy(key, "tag").agg(F.count(F.lit(1)).alias("n")))


def aggregate_profiles(tagged: DataFrame, mapping: DataFrame) -> DataFrame:
    """weight = rows of the profile carrying the tag.

    Rows get their profile while their tags are still one list, so single tags
    are shuffled only once, as counts.  The hash join holds a part of ``mapping``,
    one row per id, and lets the tagged rows pass unsorted, so a hot id takes no
    more memory."""
    users = mapping.select("id", "profile_id").hint("shuffle_hash")
    rows = tagged.select("primary_id", "tags").join(users, F.col("primary_id") == F.col("id"))
    return tag_counts_by_id(rows, "profile_id").select("profile_id", "tag", F.col("n").cast("double").alias("weight"))


def merge_profile_history(tagged_today: DataFrame, decoded: DataFrame, day: str,
                          coeff: float = DECAY) -> DataFrame:
    """Merge by matching keys only: today's counts per primary id plus decayed
    stored weights per stored profile id."""
    today = tag_counts_by_id(tagged_today).select(
        F.col("primary_id").alias("profile_id"), "tag", F.col("n").cast("double").alias("weight"))
    old = decay_profiles(long_tags(decoded), day, coeff)
    return today.unionByName(old).groupBy("profile_id", "tag").agg(F.sum("weight").alias("weight"))


def linked_graph(tagged_today: DataFrame, history_ids: DataFrame) -> DataFrame:
    """(id, profile_id) over today's id lists and the stored profiles' ids."""
    stored = history_ids.select(F.col("profile_id").alias("src"), F.col("id").alias("dst"))
    return link_ids(id_pairs(tagged_today).unionByName(stored))


def extended_graph(tagged_today: DataFrame, history_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``linked_graph`` where no id is in two stored profiles and each is named by
    its smallest id: only the ids seen today are linked, each known one to its
    profile's name.  Returns all (id, profile_id) and those of the linked ids."""
    today = id_pairs(tagged_today).distinct()
    seen = history_ids.join(today.select(F.col("dst").alias("id")).distinct(), "id", "left_semi")
    linked = link_ids(today.unionByName(seen.select(F.col("profile_id").alias("src"), F.col("id").alias("dst"))))
    linked = linked.checkpoint(eager=True)
    names = linked.where(F.col("id") != F.col("profile_id")).select("id", F.col("profile_id").alias("_new"))
    kept = left_lookup(history_ids, "profile_id", names, "id").select("id", F.coalesce("_new", "profile_id").alias("profile_id"))
    return kept.unionByName(linked.join(history_ids.select("id"), "id", "left_anti")), linked


def daily_profiles(tagged_today: DataFrame, history_tags: DataFrame, history_ids: DataFrame,
                   day: str, coeff: float = DECAY, disjoint: bool = False) -> tuple[DataFrame, DataFrame]:
    """Today's profiles merged with the decayed history over linked ids.

    ``history_tags`` is (profile_id, snapshot_day, tag, weight) and
    ``history_ids`` (profile_id, id); both may be empty.  Returns the merged
    (profile_id, tag, weight) and the new (profile_id, id) pairs.

    ``disjoint`` says that the history is an earlier result of this function, so
    that its ids needn't be linked anew.  The history's tags are shuffled once,
    to be summed: the few profiles with a new name are looked up.
    """
    if disjoint:
        mapping, linked = extended_graph(tagged_today, history_ids)
    else:
        mapping = linked = linked_graph(tagged_today, history_ids).checkpoint(eager=True)
    today = aggregate_profiles(tagged_today, linked)
    old = decay_profiles(history_tags, day, coeff)
    stored = history_ids.select(F.col("profile_id").alias("id")).distinct()
    renamed = linked.where(F.col("id") != F.col("profile_id")).join(stored, "id", "left_semi")
    old = left_lookup(old.where(F.col("profile_id").isNotNull()), "profile_id",
                      renamed.select("id", F.col("profile_id").alias("_new")), "id")
    old = old.select(F.coalesce("_new", "profile_id").alias("profile_id"), "tag", "weight")
    merged = today.unionByName(old).groupBy("profile_id", "tag").agg(F.sum("weight").alias("weight"))
    return merged, mapping.select("profile_id", "id")


def profile_churn(tagged_today: DataFrame, history_ids: DataFrame, mapping: DataFrame) -> DataFrame:
    """'new', 'returning' or 'lapsed' per merged profile."""
    today = (tagged_today.select("primary_id").distinct()
             .join(mapping, F.col("primary_id") == mapping["id"]).select("profile_id").distinct()
             .withColumn("_t", F.lit(True)))
    old = (history_ids.select(F.col("profile_id").alias("_old")).distinct()
           .join(mapping, F.col("_old") == mapping["id"]).select("profile_id").distinct()
           .withColumn("_h", F.lit(True)))
    j = today.join(old, "profile_id", "full")
    status = (F.when(F.col("_t") & F.col("_h"), "returning")
               .when(F.col("_t"), "new").otherwise("lapsed"))
    return j.select("profile_id", status.alias("status"))


def top_tags(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Each profile's k heaviest tags (weight desc, tag asc), ranks from 1.

    A rank filter on ``row_number`` lets Spark keep only k rows per profile
    in each task before the shuffle.
    """
    from pyspark.sql import Window
    w = Window.partitionBy("profile_id").orderBy(F.col("weight").desc(), F.col("tag").asc())
    return (profiles.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
                    .select("profile_id", "rank", "tag", "weight"))


def audience_by_tags(profiles: DataFrame, tags: list[str], min_weight: float) -> DataFrame:
    """Profiles holding every listed tag with weight ≥ min_weight; score =
    sum of those weights."""
    hit = profiles.where(F.col("tag").isin(*tags) & (F.col("weight") >= min_weight))
    return (hit.groupBy("profile_id").agg(F.count_distinct("tag").alias("_n"), F.sum("weight").alias("score"))
               .where(F.col("_n") == len(set(tags))).select("profile_id", "score"))


# ------------------------------------------------------------ documents

# Export fields by tag prefix; the prefix is stripped from the value.
PREFIX_FIELDS = (("APP", "app"), ("PZ", "pz"), ("CZ", "cz"), ("LC", "lc"), ("CN", "cn"),
                 ("BA", "ba"), ("K", "keywords"), ("SEX", "sex"), ("AGE", "age"))
# Device codes and the labels they export as.
CODE_LABELS = {
    "os": {"D00010001": "android", "D00010002": "ios", "D00010003": "wp", "D00010004": "其他"},
    "network": {"D00020001": "WIFI", "D00020002": "4G", "D00020003": "3G", "D00020004": "2G",
                "D00020005": "NETWORKOTHER"},
    "isp": {"D00030001": "移动", "D00030002": "联通", "D00030003": "电信", "D00030004": "OPERATOROTHER"},
}
DOC_FIELDS = ["os", "network", "isp", "app", "pz", "cz", "lc", "cn", "ba", "keywords", "sex", "age"]


def profile_documents(profiles: DataFrame) -> DataFrame:
    """One document per profile: twelve arrays of (value, weight) sorted by
    value; tags of no field are skipped."""
    field = None
    value = None
    for name, labels in CODE_LABELS.items():
        for code, label in labels.items():
            c = F.col("tag") == code
            field = F.when(c, F.lit(name)) if field is None else field.when(c, F.lit(name))
            value = F.when(c, F.lit(label)) if value is None else value.when(c, F.lit(label))
    for prefix, name in PREFIX_FIELDS:
        c = F.col("tag").startswith(prefix)
        field = field.when(c, F.lit(name))
        value = value.when(c, F.substring(F.col("tag"), len(prefix) + 1, 1 << 30))
    routed = profiles.select("profile_id", field.alias("_field"), value.alias("_value"), "weight") \
                     .where(F.col("_field").isNotNull())
    item = F.struct(F.col("_value").alias("value"), F.col("weight").alias("weight"))
    aggs = [F.sort_array(F.collect_list(F.when(F.col("_field") == f, item))).alias(f) for f in DOC_FIELDS]
    docs = routed.groupBy("profile_id").agg(*aggs)
    keys = profiles.select("profile_id").distinct()
    empty = F.array().cast("array<struct<value:string,weight:double>>")
    return keys.join(docs, "profile_id", "left").select(
        "profile_id", *[F.coalesce(F.col(f), empty).alias(f) for f in DOC_FIELDS])


def bulk_lines(docs: DataFrame) -> DataFrame:
    """Bulk-load text: an index action line and the document line per profile."""
    action = F.to_json(F.struct(F.struct(F.col("profile_id").alias("_id")).alias("index")))
    body = F.to_json(F.struct(*[F.col(f) for f in DOC_FIELDS]))
    return docs.select(F.concat(action, F.lit("\n"), body).alias("value"))
