"""Conversations rebuilt from messages that quote what they answer."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skusync.operators.graphs import resolve_chains
from skusync.session import ensure_checkpoint_dir

QUOTE_MARKS = re.compile(r"(?:[ \t]*>)+ ?")
#: The line with which mail programs introduce a quotation, in the languages of the corpus.
INTRODUCTION = re.compile(r".*\b(wrote|schrieb|a écrit|escribió)\b.*:\s*")


def split_quotes(text: str) -> dict[int, str]:
    """A message's text at each quote level; level 0 is its own, without the lines that introduce quotes."""
    levels: dict[int, list[str]] = defaultdict(list)
    for line in text.split("\n"):
        marks = QUOTE_MARKS.match(line)
        level = marks[0].count(">") if marks else 0
        if level and levels[0] and INTRODUCTION.fullmatch(levels[0][-1]):
            levels[0].pop()
        levels[level].append(line[marks.end():] if marks else line)
    return {level: "\n".join(lines).strip() for level, lines in levels.items()}


def passage_key(*passages: str) -> bytes:
    """A digest of passages in which case and white space make no difference."""
    return xxhash.xxh3_128_digest("\0".join(" ".join(p.lower().split()) for p in passages))


def paragraph_keys(text: str) -> list[bytes]:
    return [passage_key(p) for p in re.split(r"\n\s*\n", text) if p.strip()]


def context_keys(levels: dict[int, str], first: int) -> list[bytes]:
    """Digests of the text at level ``first`` alone, with the next level, and so on to the deepest one."""
    keys = []
    for level in sorted(n for n, text in levels.items() if n >= first and text):
        keys.append(xxhash.xxh3_128_digest((keys[-1] if keys else b"") + b"%d:" % (level - first) + passage_key(levels[level])))
    return keys


def parse_messages(messages: DataFrame) -> DataFrame:
    """Each message's own text and the digests that link it.

    ``node`` stands for the own text and all that it quotes, ``contexts`` for the same cut off after each
    level. ``answers`` has the contexts of the message that is quoted. ``own`` and ``quoted`` hold the digests of single paragraphs, for quotations that are cut short.
    """

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            levels = [split_quotes(t or "") for t in batch.column("text").to_pylist()]
            own, first = ([found.get(n, "") for found in levels] for n in range(2))
            contexts = [context_keys(found, 0) for found in levels]
            yield pa.RecordBatch.from_pydict({
                "message_id": batch.column("message_id"), "role": batch.column("role"), "text": pa.array(own, pa.string()),
                "node": pa.array([keys[-1] if keys else b"" for keys in contexts], pa.binary()),
                "contexts": pa.array(contexts, pa.list_(pa.binary())),
                "answers": pa.array([context_keys(found, 1) if a else None for a, found in zip(first, levels)], pa.list_(pa.binary())),
                "own": pa.array(map(paragraph_keys, own), pa.list_(pa.binary())),
                "quoted": pa.array(map(paragraph_keys, first), pa.list_(pa.binary()))})

    return messages.select("message_id", "role", "text").where("message_id is not null").mapInArrow(
        parse, "message_id bigint, role string, text string, node binary, contexts array<binary>, answers array<binary>, own array<binary>, quoted array<binary>")


def link_replies(messages: DataFrame) -> DataFrame:
    """Rebuild conversations from messages in which replies quote what they answer.

    ``messages`` needs message_id (growing with time), role and text; other columns are left aside. Quoted
    lines begin with one ``>`` for each level. A reply belongs to the earliest message whose own text and
    quotations are those that it quotes, on as many levels as possible; a message that quotes no more than
    those goes first. Otherwise it belongs to that with most of the quoted paragraphs. Messages that agree on
    all levels are one message of the conversation, and the earliest stands for them.

    Returns one row for each row with a message_id: conversation_id (the first message), turn (how many
    messages lead to this one), message_id, parent_id (null for first messages and where the quoted one is
    not there), role and text without quotations. Null texts count as empty. Rows that repeat a message_id
    share its place.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    parsed = parse_messages(messages).checkpoint()
    earliest = F.min(F.struct(F.col("message_id").alias("first_id"), "contexts", "answers", "own", "quoted"))
    nodes = parsed.groupBy("node").agg(earliest.alias("message")).select("node", "message.*").checkpoint()
    replies = nodes.where("answers is not null")
    # Each context leads to the earliest message that ends with it, and to the earliest that has it.
    contexts = (nodes.select("node", "first_id", F.explode("contexts").alias("context")).groupBy("context").agg(
        F.min(F.when(F.col("context") == F.col("node"), F.col("first_id"))).alias("whole_id"), F.min("first_id").alias("any_id")))
    # The quoted text alone says little where more is quoted, so two levels must agree then.
    by_context = (replies.select("first_id", F.size("answers").alias("depth"), F.posexplode("answers").alias("level", "context"))
                  .where("level > 0 or depth = 1").join(contexts, "context").where("any_id < first_id")
                  .groupBy("first_id").agg(F.max_by(F.expr("if(whole_id < first_id, whole_id, any_id)"), "level").alias("parent_id")))
    # Each paragraph leads to the earliest message that has it, so a common one makes no pairs.
    origins = nodes.select("first_id", F.explode("own").alias("passage")).groupBy("passage").agg(F.min("first_id").alias("parent_id"))
    by_passage = (replies.join(by_context, "first_id", "left_anti").select("first_id", F.explode("quoted").alias("passage"))
                  .join(origins, "passage").where("parent_id < first_id").groupBy("first_id", "parent_id").count()
                  .groupBy("first_id").agg(F.max_by("parent_id", F.struct("count", "parent_id")).alias("parent_id")))
    links = by_context.select("first_id", "parent_id").unionByName(by_passage).checkpoint()
    chains = resolve_chains(links.select(F.col("first_id").alias("node"), F.col("parent_id").alias("target")),
                            nodes.select(F.col("first_id").alias("node")))
    placed = (nodes.select("node", "first_id").join(links, "first_id", "left")
              .join(chains.select(F.col("node").alias("first_id"), "final_item", "hops"), "first_id", "left")
              .select("node", "parent_id", F.coalesce("final_item", "first_id").alias("conversation_id"),
                      F.coalesce("hops", F.lit(0)).alias("turn")))
    return parsed.select("node", "message_id", "role", "text").join(placed, "node").select(
        "conversation_id", "turn", "message_id", "parent_id", "role", "text")
