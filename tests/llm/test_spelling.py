import random
import re
from collections import Counter

import pytest

from skusync.llm import spelling
from skusync.llm.spelling import SortedWords, spelling_variants
from tests.llm.rows import ODD_TEXTS, documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def brute_force(texts):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(LOWER)))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: sorted((-counts[o], o) for o in counts if one_edit(w, o)) for w in counts}
    forms = {w: n[0][1] if n and -n[0][0] >= 5 * counts[w] else None for w, n in near.items()}

    def root(word):
        return root(forms[word]) if forms[word] else word

    return {(w, forms[w], root(w), counts[w], len(near[w]), counts.get(forms[w])) for w in counts}


@pytest.mark.parametrize("list_words", [1 << 16, 40])
def test_equal_to_brute_force(spark, monkeypatch, list_words):
    monkeypatch.setattr(spelling, "LIST_WORDS", list_words)
    monkeypatch.setattr(spelling, "ASKED_WORDS", 50)
    rng = random.Random(3)
    words = ["".join(rng.choice("aabéz") for _ in range(rng.randint(5, 9))) for _ in range(300)] + ["prefix" + c * n for c in "xyÿ" for n in (1, 2, 3, 200)]
    texts = [" ".join(rng.choice(words) for _ in range(50)) for _ in range(60)]
    texts += [f"{w.upper()}, {w}-{w}\n" * rng.choice([1, 2, 9, 60]) for w in words] + ["Ägypten, ägypten × a÷b日本"] * 6 + ODD_TEXTS * 5
    got = {tuple(r) for r in spelling_variants(documents(spark, texts)).collect()}
    want = brute_force(texts)
    assert got == want and sum(1 for w in want if w[1]) > 5


def test_chains_lead_to_the_last_form(spark):
    counts = {"banana": 800, "banane": 150, "bananes": 28, "bananess": 5, "kiwiki": 4}
    found = {r.word: (r.form, r.root) for r in spelling_variants(documents(spark, [f"{w} " * n for w, n in counts.items()])).collect()}
    assert found == {"banana": (None, "banana"), "banane": ("banana", "banana"), "bananes": ("banane", "banana"), "bananess": ("bananes", "banana")}


def test_shared_beginnings():
    words = sorted(["abc", "abcd", "abd", "b", "bcd"])
    assert SortedWords(words).shared.tolist() == [0, 3, 2, 0, 1, 0]


def test_no_words(spark):
    assert spelling_variants(documents(spark, [])).count() == 0 == spelling_variants(documents(spark, ODD_TEXTS)).count()
