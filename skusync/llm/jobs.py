"""Ready-to-run jobs over a folder of tables, each taking (spark, folder)."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skusync.llm.benchmarks import find_items
from skusync.llm.bpe import encode_documents
from skusync.llm.exact_dedup import exact_duplicates
from skusync.llm.language import fit_language_filters, identify_languages
from skusync.llm.neighbours import nearest_neighbours
from skusync.llm.packing import pack_documents
from skusync.llm.pages import extract_main_text
from skusync.llm.quality import quality_scores
from skusync.llm.simhash import near_duplicates
from skusync.llm.suffix_dedup import mark_repeats, without_stretches


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
                         "batch_id")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    encoded = encode_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), decoded=True)
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded_text", 256).alias("decoded_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return exact_duplicates(table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its SimHash fingerprint and its group of near copies."""
    return near_duplicates(table(spark, folder, "documents"), shingle_words=3, most_bits=2).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


#: Documents that score less are taken for low quality.
LEAST_QUALITY = 0.3


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` parts that its id is dealt into."""
    return F.crc32(F.col(doc_id).cast("string")) % folds == fold


def scored_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fold."""
    labels = table(spark, folder, "labels").where(~in_fold("doc_id", 5, 0))
    scores = quality_scores(table(spark, folder, "documents"), labels)
    return scores.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score",
                         (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, with a digest of what is left."""

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, stretches in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "repeats"))):
                whole = (text or "").encode()
                kept, runs = without_stretches(whole, stretches)
                rows.append((doc_id, len(whole), len(whole) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return mark_repeats(table(spark, folder, "documents")).select("doc_id", "text", "repeats").mapInArrow(
        digest, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def identified_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned outside the held-out fold."""
    documents = table(spark, folder, "documents")
    filters = fit_language_filters(documents.where(~in_fold("doc_id", 3, 1)))
    return identify_languages(documents, filters).select(
        "doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "lang_pred", "score")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_main_text(table(spark, folder, "pages")).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    embeddings = table(spark, folder, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 20 = 0"), neighbours=20)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in benchmark items, with a digest of those items' ids."""
    found = find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"), window=10)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["words"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
