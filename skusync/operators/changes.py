"""Change detection between today's catalog and the previous snapshot.

``detect_changes`` compares, per item key, the *set* of distinct rows on each
side. Rows are reduced to a SHA-256 digest of their JSON text (field names
included, so a null in one column never collides with a value in another),
which keeps the shuffle to a key and 64 hex characters per row instead of 96
wide columns. Both aggregations combine map-side, so a key or a row repeated
across a third of the table still reaches each reducer as one partial row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skusync.functions.scalars import ident
from skusync.llm.membership import KeyFilter
from skusync.session import ensure_checkpoint_dir
from skusync.spec import CATALOG_COLUMNS, KEY

INSERT, UPDATE, DELETE = "insert", "update", "delete"


def row_digest(columns: list[str]) -> F.Column:
    """A collision-resistant digest of a row; equal rows (nulls equal) give equal digests."""
    fields = ", ".join(ident(c) for c in columns)
    return F.expr(f"sha2(to_json(struct({fields})), 256)")


def conform_columns(df: DataFrame, columns: list[str], like: DataFrame | None = None) -> DataFrame:
    """Keep ``columns`` in that order; absent ones become typed nulls (from ``like``)."""
    types = {f.name: f.dataType.simpleString()
             for f in (like.schema.fields if like is not None else [])}
    have = set(df.columns)
    if list(df.columns) == list(columns):
        return df
    return df.selectExpr(*[ident(c) if c in have
                           else f"CAST(NULL AS {types.get(c, 'string')}) AS {ident(c)}"
                           for c in columns])


#: What stands for a key's set of rows: how many differ, and their digests combined in any order.
ROW_SET = ["n_rows", *[f"digest_{i}" for i in range(4)]]


def row_sets(rows: DataFrame, key: str = KEY, columns: list[str] | None = None) -> DataFrame:
    """One narrow row per key for its set of distinct rows: two keys' columns are equal exactly when the sets are."""
    cols = columns or [c for c in CATALOG_COLUMNS if c in rows.columns]
    distinct = rows.select(key, row_digest(cols).alias("_d")).distinct()
    # 15 hexadecimal digits fit a long integer.
    parts = [F.expr(f"bit_xor(CAST(conv(substr(_d, {1 + 15 * i}, 15), 16, 10) AS BIGINT))").alias(f"digest_{i}") for i in range(4)]
    return distinct.groupBy(key).agg(F.count("*").alias("n_rows"), *parts)


def compare_row_sets(current: DataFrame, previous: DataFrame, key: str = KEY) -> DataFrame:
    """Keys whose row sets differ between two results of ``row_sets``: key and change_type."""
    sides = [rows.select(key, F.struct(*ROW_SET).alias(name)) for rows, name in ((current, "_current"), (previous, "_previous"))]
    change = (F.when(F.col("_previous").isNull(), INSERT).when(F.col("_current").isNull(), DELETE)
              .when(F.col("_current") != F.col("_previous"), UPDATE))
    return sides[0].join(sides[1], key, "full").select(key, change.alias("change_type")).where("change_type IS NOT NULL")


def detect_changes(current: DataFrame, previous: DataFrame, key: str = KEY,
                   columns: list[str] | None = None) -> DataFrame:
    """One row per key whose row sets differ, labelled insert, update or delete.

    Comparing a catalog with itself gives nothing; repeated identical rows
    count once; every non-key column counts. Keys are never null.
    """
    cols = columns or [c for c in CATALOG_COLUMNS if c in current.columns]
    return compare_row_sets(row_sets(current, key, cols), row_sets(conform_columns(previous, cols, like=current), key, cols), key)


def single_rows(df: DataFrame, columns: list[str], key: str = KEY, prefix: str = "") -> DataFrame:
    """Keys with exactly one distinct row, with that row's ``columns``.

    Uses min/max of the row digest (equal exactly when there is one distinct
    row) and ``first`` of each column: all combine map-side, so a hot key
    costs one partial row per task, not one task holding the whole group.
    """
    cols = [c for c in CATALOG_COLUMNS if c in df.columns]
    d = df.select(key, row_digest(cols).alias("_d"), *columns)
    agg = d.groupBy(key).agg(F.min("_d").alias("_dmin"), F.max("_d").alias("_dmax"),
                             *[F.expr(f"first({ident(c)}) AS {ident(prefix + c)}")
                               for c in columns])
    return agg.where(F.col("_dmin") == F.col("_dmax")).drop("_dmin", "_dmax")


def updated_rows(rows: DataFrame, changes: DataFrame, key: str = KEY) -> DataFrame:
    """The rows of updated keys; only these can differ between the two sides."""
    return rows.join(changes.where(F.col("change_type") == UPDATE).select(key), key, "left_semi")


def price_changes(current: DataFrame, previous: DataFrame, changes: DataFrame,
                  price_columns: list[str], key: str = KEY) -> DataFrame:
    """Per updated key with one distinct row on each side, the prices that changed."""
    cur = single_rows(updated_rows(current, changes, key), price_columns, key, "new_")
    prev = single_rows(updated_rows(conform_columns(previous, CATALOG_COLUMNS, like=current), changes, key),
                       price_columns, key, "old_")
    both = cur.join(prev, key, "inner")
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("old_" + c).alias("old_value"),
                 F.col("new_" + c).alias("new_value"))
        for c in price_columns])
    exploded = both.select(key, F.inline(F.filter(
        entries, lambda e: ~e["old_value"].eqNullSafe(e["new_value"]))))
    return exploded.select(
        key, "column_name", "old_value", "new_value",
        (F.col("new_value") - F.col("old_value")).cast("decimal(18,2)").alias("delta"))


def changed_columns(current: DataFrame, previous: DataFrame, changes: DataFrame,
                    key: str = KEY) -> DataFrame:
    """For updated keys with one distinct row per side, the columns whose values changed."""
    compare = [c for c in CATALOG_COLUMNS if c != key and c in current.columns]
    cur = single_rows(updated_rows(current, changes, key), compare, key, "n_")
    prev = single_rows(updated_rows(conform_columns(previous, CATALOG_COLUMNS, like=current), changes, key),
                       compare, key, "o_")
    both = cur.join(prev, key)
    names = ", ".join(f"CASE WHEN NOT ({ident('n_' + c)} <=> {ident('o_' + c)}) THEN '{c}' END"
                      for c in compare)
    return both.select(key, F.expr(f"explode(filter(array({names}), n -> n IS NOT NULL))")
                       .alias("column_name"))


def change_summary_by_line(changes: DataFrame, current: DataFrame, previous: DataFrame,
                           key: str = KEY, line: str = "ProductLine") -> DataFrame:
    """Inserts, updates and deletes per product line.

    The line comes from the current rows for inserts and updates and from the
    snapshot for deletes; a key whose rows carry several lines counts once under each.
    """
    cur_lines = current.select(key, line).distinct()
    prev_lines = previous.select(key, line).distinct()
    live = changes.where(F.col("change_type") != DELETE).join(cur_lines, key)
    gone = changes.where(F.col("change_type") == DELETE).join(prev_lines, key)
    both = live.unionByName(gone).distinct()
    return both.groupBy(line).agg(
        F.count_if(F.col("change_type") == INSERT).cast("bigint").alias("n_insert"),
        F.count_if(F.col("change_type") == UPDATE).cast("bigint").alias("n_update"),
        F.count_if(F.col("change_type") == DELETE).cast("bigint").alias("n_delete"))


# The as-written delta and its building blocks, kept for comparison with the
# keyed comparison above.

def stack_snapshots(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Union all by name with a ``_rank`` of 0 for current rows and 1 for previous ones."""
    return (current.withColumn("_rank", F.lit(0))
            .unionByName(previous.withColumn("_rank", F.lit(1)), allowMissingColumns=True))


def drop_all_duplicates(df: DataFrame, columns: list[str]) -> DataFrame:
    """Remove every row whose values over ``columns`` occur more than once (nulls equal).

    Only digests are shuffled to count them. A filter of bounded size then leaves most rows that
    go where they are, so the join moves and sorts little more than the wide rows that stay.
    """
    ensure_checkpoint_dir(df.sparkSession)
    digest = F.unhex(row_digest(columns))
    single = (df.select(digest.alias("_d")).groupBy("_d").count()
              .where(F.col("count") == 1).select("_d").checkpoint())
    may_stay = KeyFilter.of(single, F.xxhash64("_d")).test(F.xxhash64("_d"))
    return df.withColumn("_d", digest).where(may_stay).join(single, "_d", "left_semi").drop("_d")


def first_per_key(df: DataFrame, key: str, order: list) -> DataFrame:
    """Keep the first row per key by ``order``.

    Expressed as ``min_by`` in a grouped aggregate so that it combines
    map-side: a hot key never gathers its whole group in one task.
    """
    cols = df.columns
    packed = F.struct(*[F.col(c) for c in cols]).alias("_row")
    picked = df.groupBy(key).agg(F.min_by(packed, F.struct(*order)).alias("_row"))
    return picked.select("_row.*")


def changed_rows_by_value(current: DataFrame, previous: DataFrame, key: str = KEY) -> DataFrame:
    """The delta computed by value, ignoring the key when comparing rows.

    Rows present on only one side survive; a key keeps its current row over
    its previous one. Equal rows under different keys cancel each other, and
    a stale row can survive when its replacement equals another row: use
    ``detect_changes`` for a keyed comparison.
    """
    cols = [c for c in current.columns if c != key]
    prev = conform_columns(previous, current.columns, like=current)
    stacked = stack_snapshots(current, prev)
    survivors = drop_all_duplicates(stacked, cols)
    first = first_per_key(survivors, key, [F.col("_rank")] + [F.col(c) for c in cols])
    return first.drop("_rank").select(*current.columns)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
