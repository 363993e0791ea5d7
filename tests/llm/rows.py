"""Small tables for tests, with columns whose names the operators use themselves."""

from __future__ import annotations

import random

# All texts here are made up for the tests.
WORDS = "the of and river stone light winter garden paper music window quiet letter market bridge silver".split()
ODD_TEXTS = [None, "", " ", "\n\t", "a", "A", "it's 'S '' ", "x" * 5000, "ß Σας İ é é", "日本語 テキスト", "🙂🙂", "  ", "same text", "SAME TEXT", "same text"]


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ed", ","]) for _ in range(words)) + "."


def documents(spark, texts):
    """Rows with the given texts, doc_id from 0 on."""
    rows = [(i, t, f"key{i}", i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, count long, repeats string")
