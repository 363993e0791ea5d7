"""Near-duplicate detection of item titles: every pair of texts whose shingle sets are similar enough.

A title's shingles are its sets of three consecutive lower-cased words. Two sets with a
Jaccard index of at least ``threshold`` share that part of the larger one. So when each set is
ordered from its rarest shingle to its most common one, they must share one of their first few.
Only sets that do are compared, where they meet; wordings that many titles have bring
none together. Identical sets are merged first, so an often-copied title costs one
set, not a group of rows paired with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skusync.session import ensure_checkpoint_dir

WORD_SPLIT = r"(?U)\s+"


def shingle_sets(df: DataFrame, key: str, text: str) -> DataFrame:
    """``(key, shingles)``: distinct 3-word shingles of each non-empty text."""
    words = F.filter(F.split(F.lower(F.col(text)), WORD_SPLIT), lambda w: w != "")
    sh = F.expr("array_sort(array_distinct(transform(sequence(1, size(_w) - 2), "
                "i -> concat_ws(' ', slice(_w, i, 3)))))")
    out = (df.where(F.col(key).isNotNull() & F.col(text).isNotNull())
           .select(key, words.alias("_w"))
           .where(F.size("_w") >= 3)
           .select(key, sh.alias("shingles")))
    return out


def _jaccard(a: str, b: str) -> F.Column:
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def rare_shingles(sets: DataFrame, threshold: float) -> DataFrame:
    """``(shingle, set_id, hashes)``: the shingles by which each set must meet those similar to it.

    Shingles are hashed, and ``hashes`` has all of the set's. Those that no other set has are left out.
    """
    hashed = sets.select("set_id", F.explode(F.transform("shingles", lambda s: F.xxhash64(s))).alias("shingle"))
    # Stored, so that both sides of the join are shuffled anew and Spark can split a common shingle's rows.
    shared = hashed.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").checkpoint()
    ordered = hashed.join(shared, "shingle", "left").groupBy("set_id").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(1)).alias("n"), "shingle"))).alias("rarest"))
    # The small difference keeps rounding from asking for one shared shingle too many.
    first = F.size("rarest") - F.ceil(F.size("rarest") * threshold - 1e-9).cast("int") + 1
    meeting = F.filter(F.slice("rarest", 1, first), lambda s: s["n"] > 1)
    return ordered.select("set_id", F.col("rarest.shingle").alias("hashes"), F.explode(meeting["shingle"]).alias("shingle"))


def near_duplicates(df: DataFrame, key: str, text: str, threshold: float = 0.8) -> DataFrame:
    """``(item_a, item_b, similarity)`` for distinct keys with Jaccard >= threshold.

    ``item_a < item_b``; when a key has several texts, the best pair counts.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sets = shingle_sets(df, key, text).withColumn(
        "set_id", F.unhex(F.sha2(F.concat_ws("\u0001", "shingles"), 256)))
    members = sets.select(key, "set_id").distinct().checkpoint()
    distinct_sets = sets.select("set_id", "shingles").dropDuplicates(["set_id"]).checkpoint()
    meeting = rare_shingles(distinct_sets, threshold).checkpoint()
    a = meeting.select("shingle", F.col("set_id").alias("set_a"), F.col("hashes").alias("_ha"))
    b = meeting.select("shingle", F.col("set_id").alias("set_b"), F.col("hashes").alias("_hb"))
    candidates = (a.join(b, "shingle").where((F.col("set_a") < F.col("set_b")) & (_jaccard("_ha", "_hb") >= threshold))
                  .select("set_a", "set_b").distinct())
    sa = distinct_sets.select(F.col("set_id").alias("set_a"), F.col("shingles").alias("_sa"))
    sb = distinct_sets.select(F.col("set_id").alias("set_b"), F.col("shingles").alias("_sb"))
    scored = (candidates.join(sa, "set_a").join(sb, "set_b")
              .select("set_a", "set_b", _jaccard("_sa", "_sb").alias("similarity"))
              .where(F.col("similarity") >= threshold))
    # Identical shingle sets are similarity 1 without a comparison.
    same = members.groupBy("set_id").agg(F.count("*").alias("n")).where("n > 1").select(
        F.col("set_id").alias("set_a"), F.col("set_id").alias("set_b"), F.lit(1.0).alias("similarity"))
    pairs = scored.unionByName(same)
    ma = members.select(F.col(key).alias("item_a"), F.col("set_id").alias("set_a"))
    mb = members.select(F.col(key).alias("item_b"), F.col("set_id").alias("set_b"))
    # Within one set each pair would come twice, and every item with itself.
    both_ways = (pairs.join(ma, "set_a").join(mb, "set_b")
                 .where((F.col("set_a") != F.col("set_b")) | (F.col("item_a") < F.col("item_b")))
                 .select(F.least("item_a", "item_b").alias("item_a"),
                         F.greatest("item_a", "item_b").alias("item_b"), "similarity")
                 .where(F.col("item_a") != F.col("item_b")))
    return both_ways.groupBy("item_a", "item_b").agg(F.max("similarity").alias("similarity"))
