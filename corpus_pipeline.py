"""From raw documents to training sequences: filter, remove duplicates, and pack.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written and read again
as the next stage's ``docs``. All but the last return the columns of ``docs``. ``folder`` holds the
tables that stages learn from. Rows are dropped one by one, whatever doc_id they have or share.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skusync.llm.batches import free_name
from skusync.llm.exact_dedup import exact_duplicates
from skusync.llm.jobs import LEAST_QUALITY, in_fold, table, tokenizer_file
from skusync.llm.packing import pack_documents
from skusync.llm.quality import quality_scores
from skusync.llm.simhash import near_duplicates
from skusync.llm.suffix_dedup import remove_repeats
from skusync.session import run_folder


def with_row_keys(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key of each row, made from its place in the stored files, and that column's name.

    So it is the same whenever the rows are read. Rows that come from no file are stored first.
    """
    name = free_name(docs, "_row")
    place = F.concat_ws("#", "_metadata.file_path", F.col("_metadata.row_index").cast("string"))
    try:
        return docs.withColumn(name, F.unhex(F.md5(place))), name
    except AnalysisException:
        stored = f"{run_folder(spark, 'corpus')}/rows"
        docs.write.parquet(stored)
        return spark.read.parquet(stored).withColumn(name, F.unhex(F.md5(place))), name


def by_row(rows: DataFrame, row: str) -> DataFrame:
    """The texts of ``rows``, with the row's key for a doc_id."""
    return rows.select(F.col(row).alias("doc_id"), "text")


def without(rows: DataFrame, row: str, dropped: DataFrame) -> DataFrame:
    """``rows`` except those whose key is a doc_id of ``dropped``."""
    return rows.join(dropped.select(F.col("doc_id").alias(row)), row, "left_anti").drop(row)


def one_of_each(rows: DataFrame, row: str, groups: DataFrame, group: str, order: Column) -> DataFrame:
    """Of the rows that ``groups`` puts in one ``group``, the one that is smallest in ``order``."""
    members = rows.select(F.col(row).alias("key"), "doc_id").join(groups.select(F.col("doc_id").alias("key"), F.col(group).alias("group")), "key")
    kept = members.groupBy("group").agg(F.min_by("key", order).alias("doc_id"))
    return without(rows, row, groups.select("doc_id").join(kept, "doc_id", "left_anti"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what the quality classifier rejects. A fifth of the labels is kept for its evaluation.

    Null and empty texts are scored like any other.
    """
    rows, row = with_row_keys(spark, docs)
    labels = table(spark, folder, "labels").where(~in_fold("doc_id", 5, 0)).select("doc_id", "quality")
    labels = rows.select(F.col(row).alias("key"), "doc_id").join(labels, "doc_id").select(F.col("key").alias("doc_id"), "quality")
    return without(rows, row, quality_scores(by_row(rows, row), labels).where(F.col("score") < LEAST_QUALITY))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts, keep one row: that with the largest doc_id. Null and empty texts are equal."""
    rows, row = with_row_keys(spark, docs)
    order = F.struct(F.col("doc_id").isNull(), F.bitwise_not("doc_id"), "key")
    return one_of_each(rows, row, exact_duplicates(by_row(rows, row)), "digest", order)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies, keep one row: that with the smallest doc_id.

    Texts without a word, null ones included, are copies of each other.
    """
    rows, row = with_row_keys(spark, docs)
    groups = near_duplicates(by_row(rows, row), shingle_words=3, most_bits=2)
    return one_of_each(rows, row, groups, "component_id", F.struct(F.col("doc_id").isNull(), "doc_id", "key"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out every passage of 200 bytes or more that also stands elsewhere. Null and shorter texts stay as they are."""
    cut = remove_repeats(docs, length=200)
    return cut.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else cut


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize what is left and cut it into sequences without padding, in batches of equal length; one row for each piece.

    A null or empty text is one piece, which holds only the end mark.
    """
    pieces = pack_documents(docs, tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
                         "batch_id", "ids")


STAGES = [
    ("quality", drop_low_quality),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result stays in a folder of this run."""
    docs, results = table(spark, folder, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{results}/{name}")
        docs = spark.read.parquet(f"{results}/{name}")
    return docs
