import os
import struct
import tracemalloc

import numpy as np
import pytest
from tokenizers import Tokenizer

from skusync.llm import bpe
from skusync.llm.bpe import encode_documents, encoder
from skusync.llm.packing import pack_documents, piece_lengths, write_length_buckets
from skusync.llm.rolling import equal_substrings
from tests.llm.rows import ODD_TEXTS, documents, prose

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
TEXTS = [t or "" for t in ODD_TEXTS] + [prose(i) for i in range(20)] + [
    "'s", "it's 's ''s 'll'd", "  a  b \n c\n\nd  ", "x<|endoftext|>y <|endoftext|>", "<|startoftext|>a", "123 4５6 ½", "don'T we'Re",
    "ab'" * 50, "\t\tx", "trailing ", "1 22\n333  4444"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", FILES)
def test_ids_equal_those_of_the_tokenizers_library(name):
    ids, offsets = encoder(path(name)).encode(TEXTS)
    want = Tokenizer.from_file(path(name)).encode_batch(TEXTS, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [w.ids for w in want]


def hash_twins(doublings):
    """Two made-up words of 2 ** doublings letters with the same polynomial hash modulo 2 ** 64."""
    one, two = "a", "b"
    for _ in range(doublings):
        one, two = one + two, two + one
    return one, two


@pytest.mark.parametrize("name", FILES)
def test_unusual_words_equal_those_of_the_library(name):
    texts = [" ".join(hash_twins(10)), " ".join(hash_twins(11)), "a\ua7cb1 \U00010d50\U00010d51b \U00013460\U00013461, \U00010d40\U00010d41", "ab" * 600 + " " + "ab" * 599 + "ac"]
    ids, offsets = encoder(path(name)).encode(texts)
    want = Tokenizer.from_file(path(name)).encode_batch(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [w.ids for w in want]


def test_equal_substrings():
    rng = np.random.default_rng(1)
    data = np.tile(rng.integers(97, 99, 90, dtype=np.uint8), 3)
    data[200] ^= 1
    starts, others = rng.integers(0, 180, (2, 3000))
    others[:1500] = (starts[:1500] + 90) % 180
    lengths = rng.integers(0, 90, 3000)
    want = [data[a:a + n].tobytes() == data[b:b + n].tobytes() for a, b, n in zip(starts, others, lengths)]
    assert equal_substrings(data, starts, starts + lengths, others, others + lengths).tolist() == want and 0 < sum(want) < 3000


def test_many_special_tokens_take_linear_time():
    bpe_encoder = encoder(path(FILES[0]))
    token, = {s for s in bpe_encoder.specials if s == "<|endoftext|>"}
    ids, _ = bpe_encoder.encode([(token + "x") * 200_000])
    assert len(ids) == 400_000 and set(ids[::2].tolist()) == {bpe_encoder.specials[token]}


def test_long_texts_are_encoded_in_parts(monkeypatch):
    text = "\n ".join(prose(i) + " it's  <|endoftext|>" for i in range(40))
    for name in FILES:
        whole = encoder(path(name)).encode([text, "", text[:50]])
        with monkeypatch.context() as patch:
            patch.setattr(bpe, "PART_CHARACTERS", 100)
            parts = encoder(path(name)).encode([text, "", text[:50]])
        assert all((a == b).all() for a, b in zip(whole, parts))


def test_documents_round_trip(spark):
    rows = encode_documents(documents(spark, ODD_TEXTS), path(FILES[0]), decoded=True).collect()
    assert [r.decoded_text for r in rows] == [t or "" for t in ODD_TEXTS]
    assert [r.n_tokens for r in rows] == [len(r.ids) // 4 for r in rows]
    assert encode_documents(documents(spark, []), path(FILES[0])).count() == 0


def test_piece_lengths():
    assert piece_lengths(1300) == [1024, 256, 16, 4]
    assert piece_lengths(5000) == [2048, 2048, 512, 256, 128, 8]
    assert piece_lengths(0) == []


def test_packing_keeps_every_token_once(spark, tmp_path):
    texts = [*ODD_TEXTS, prose(1, 5000)]
    pieces = pack_documents(documents(spark, texts), path(FILES[1]))
    rows = sorted(pieces.collect(), key=lambda r: (r.doc_id, r.start))
    tokenizer = Tokenizer.from_file(path(FILES[1]))
    for i, text in enumerate(texts):
        own = [r for r in rows if r.doc_id == i]
        ids = [x for r in own for x in struct.unpack(f"<{r.length}I", r.ids)]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert {r.doc_tokens for r in own} == {len(ids)}
    assert all(r.length & (r.length - 1) == 0 and r.length <= 2048 and r.offset == 0 for r in rows)
    assert len({r.sequence_id for r in rows}) == len(rows)
    batches = {}
    for r in pack_documents(documents(spark, texts), path(FILES[1]), batch_tokens=4096).collect():
        batches.setdefault(r.batch_id, []).append(r.length)
    assert all(len(set(lengths)) == 1 and sum(lengths) <= 4096 for lengths in batches.values())
    assert max(map(len, batches.values())) > 1
    write_length_buckets(pieces, str(tmp_path / "sequences"))
    assert (tmp_path / "sequences" / "length=2048").is_dir()
    with pytest.raises(ValueError):
        pack_documents(documents(spark, []), path(FILES[1]), longest=1000)


def test_encoding_takes_memory_for_one_part_of_the_texts():
    bpe_encoder = encoder(path("word_bpe_49k.json"))
    bpe_encoder.encode(["warm up"])
    texts = [f"made up text {i} with number {i * i} and more words" for i in range(60000)]
    tracemalloc.start()
    try:
        bpe_encoder.encode(texts)
        assert tracemalloc.get_traced_memory()[1] < 100e6
    finally:
        tracemalloc.stop()
