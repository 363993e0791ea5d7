"""Byte-pair encoding of whole columns of text, equal to what the tokenizer files define.

A word is held as one row of part ids beside one row of the ranks of neighbouring parts.
The smallest rank is found by a scan, the boundary it stands for is deleted, and the ranks
on both sides are looked up again, until no two neighbours can be merged. Many distinct
words go through these steps at once, as rows of one array. Each block of text encodes
each of its distinct words once, so nothing is kept between blocks.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers, pre_tokenizers

from skusync.llm.batches import ragged, text_blocks
from skusync.llm.rolling import SubstringHashes, equal_substrings

# Texts are encoded in parts of about this many characters.
PART_CHARACTERS = 1 << 19
# Words end before white space at the latest, so a text can be cut there.
WORD_END = re.compile(r"(?<=\S)[ \t\r\n]")

# Widths of the arrays that short words are held in; longer words use a queue of merges.
WIDTHS = (4, 8, 12, 16, 24, 40)
NO_RANK = np.int32(2**31 - 1)

OTHER, LETTER, NUMBER, SPACE = range(4)
# The code points with Unicode's White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@functools.cache
def new_characters() -> str:
    """Characters that Python's tables lack; the tokenizers library may know them. Planes 4 to 13 hold none."""
    return "".join(c for c in map(chr, (*range(0x40000), *range(0xE0000, 0xF0000))) if unicodedata.category(c) == "Cn")


@functools.cache
def character_kinds() -> np.ndarray:
    """LETTER, NUMBER, SPACE or OTHER for every code point."""
    of = {"L": LETTER, "N": NUMBER}
    kinds = np.fromiter((of.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        runs = pre_tokenizers.Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(new_characters())
        kinds[[ord(c) for run, _ in runs for c in run]] = kind
    kinds[WHITE_SPACE] = SPACE
    return kinds


@functools.cache
def new_capitals() -> tuple[re.Pattern, dict[int, str]]:
    """Capitals among the new characters: a pattern that finds one, and their small letters."""
    small = dict(zip(map(ord, new_characters()), normalizers.Lowercase().normalize_str(new_characters())))
    small = {c: s for c, s in small.items() if ord(s) != c}
    return re.compile(f"[{''.join(map(chr, small))}]" if small else r"(?!)"), small


def byte_characters() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def cut_at_words(text: str) -> Iterator[str]:
    """The text in parts of about ``PART_CHARACTERS``, whose words are those of the whole."""
    begin = 0
    while len(text) - begin > PART_CHARACTERS and (cut := WORD_END.search(text, begin + PART_CHARACTERS)):
        yield text[begin:cut.start()]
        begin = cut.start()
    yield text[begin:]


def grouped(parts: list[str]) -> Iterator[list[str]]:
    """Consecutive parts with about ``PART_CHARACTERS`` together."""
    group, size = [], 0
    for part in parts:
        if group and size + len(part) > PART_CHARACTERS:
            yield group
            group, size = [], 0
        group.append(part)
        size += len(part)
    if group:
        yield group


class BytePairEncoder:
    """Encodes and decodes with one tokenizer file (byte-level, or with word ends)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.word_end = spec["model"].get("end_of_word_suffix") or ""
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        # The longest of those that begin at one place comes first.
        self.special = re.compile("|".join(map(re.escape, sorted(self.specials, key=len, reverse=True))) or r"(?!)")
        characters = byte_characters()
        self.inner = np.array([vocab[c] for c in characters], np.int32)
        self.final = np.array([vocab[c + self.word_end] for c in characters], np.int32)
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        self._index_pairs(keys)
        byte_of = {c: b for b, c in enumerate(characters)}
        size = max([*vocab.values(), *self.specials.values()]) + 1
        pieces = [b""] * size
        for text, i in vocab.items():
            body = text.removesuffix(self.word_end) if self.word_end else text
            if text not in self.specials:
                pieces[i] = bytes(byte_of[c] for c in body) + b" " * (body != text)
        for text, i in self.specials.items():
            pieces[i] = text.encode()
        self.piece_lengths = np.array([len(p) for p in pieces], np.int64)
        self.piece_starts = np.cumsum(self.piece_lengths) - self.piece_lengths
        self.piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)

    # -- merge ranks ---------------------------------------------------------------------

    def _index_pairs(self, keys: np.ndarray) -> None:
        """Put the pairs in an open-addressed table that whole arrays can be looked up in."""
        self.bits = max(12, int(len(keys)).bit_length() + 2)
        size = 1 << self.bits
        self.pair_keys = np.full(size, -1, np.int64)
        self.pair_ranks = np.full(size, NO_RANK, np.int32)
        # A pair that is listed twice keeps its later rank, as in a dictionary.
        ranks = {int(k): r for r, k in enumerate(keys)}
        left, rank = np.fromiter(ranks, np.int64, len(ranks)), np.fromiter(ranks.values(), np.int32, len(ranks))
        slot = self._slots(left)
        while len(left):
            free = self.pair_keys[slot] == -1
            self.pair_keys[slot[free]] = left[free]
            placed = self.pair_keys[slot] == left
            self.pair_ranks[slot[placed]] = rank[placed]
            left, rank, slot = left[~placed], rank[~placed], (slot[~placed] + 1) & (size - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of parts, NO_RANK where they can't be merged."""
        keys = left.astype(np.int64) << 32 | right
        slot = self._slots(keys)
        found = self.pair_keys[slot]
        ranks = np.where(found == keys, self.pair_ranks[slot], NO_RANK)
        again = np.flatnonzero((found != keys) & (found != -1))
        while len(again):
            slot[again] = (slot[again] + 1) & (len(self.pair_keys) - 1)
            found = self.pair_keys[slot[again]]
            hit = found == keys[again]
            ranks[again[hit]] = self.pair_ranks[slot[again[hit]]]
            again = again[~hit & (found != -1)]
        return ranks

    # -- words ---------------------------------------------------------------------------

    def merge_short(self, parts: np.ndarray) -> np.ndarray:
        """Merge the parts of many short words; rows are padded with -1 on the right."""
        n, width = parts.shape
        out = np.full((n, width), -1, np.int32)
        ranks = np.full((n, width), NO_RANK, np.int32)
        ranks[:, :-1] = self.ranks_of(parts[:, :-1].ravel(), parts[:, 1:].ravel()).reshape(n, width - 1)
        ranks[:, :-1][parts[:, 1:] < 0] = NO_RANK
        rows, columns = np.arange(n), np.arange(width)
        while len(rows):
            row = np.arange(len(rows))
            at = ranks.argmin(axis=1)
            best = ranks[row, at]
            done = best == NO_RANK
            if done.any():
                out[rows[done]] = parts[done]
                more = ~done
                rows, parts, ranks, at, best = rows[more], parts[more], ranks[more], at[more], best[more]
                row = row[:len(rows)]
                if not len(rows):
                    break
            # Delete the boundary: everything right of it moves up by one place.
            shift = np.minimum(columns + (columns > at[:, None]), width - 1) + row[:, None] * width
            parts, ranks = parts.ravel()[shift], ranks.ravel()[shift]
            parts[:, -1], ranks[:, -1] = -1, NO_RANK
            parts[row, at] = self.merged[best]
            # Only the ranks beside the merged part have changed.
            after = parts[row, np.minimum(at + 1, width - 1)]
            fresh = self.ranks_of(parts[row, at], after)
            ranks[row, at] = np.where((after < 0) | (at == width - 1), NO_RANK, fresh)
            some = np.flatnonzero(at > 0)
            ranks[some, at[some] - 1] = self.ranks_of(parts[some, at[some] - 1], parts[some, at[some]])
        return out

    def merge_long(self, parts: list[int]) -> list[int]:
        """Merge the parts of one long word with a queue, so that time stays near-linear."""
        n = len(parts)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        ranks = self.ranks_of(np.array(parts[:-1], np.int32), np.array(parts[1:], np.int32)).tolist()
        queue = [(r, i, parts[i], parts[i + 1]) for i, r in enumerate(ranks) if r != NO_RANK]
        heapq.heapify(queue)
        pairs = self._pair_dictionary
        while queue:
            rank, i, left, right = heapq.heappop(queue)
            j = after[i]
            if parts[i] != left or j >= n or parts[j] != right:
                continue
            parts[i], parts[j] = int(self.merged[rank]), -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := pairs.get((parts[i], parts[k]))) is not None:
                    heapq.heappush(queue, (r, i, parts[i], parts[k]))
            if (h := before[i]) >= 0 and (r := pairs.get((parts[h], parts[i]))) is not None:
                heapq.heappush(queue, (r, h, parts[h], parts[i]))
        return [p for p in parts if p >= 0]

    @functools.cached_property
    def _pair_dictionary(self) -> dict[tuple[int, int], int]:
        used = self.pair_keys >= 0
        return {(int(k) >> 32, int(k) & 0xFFFFFFFF): int(r) for k, r in zip(self.pair_keys[used], self.pair_ranks[used])}

    def encode_words(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each word ``data[start:start + length]``: all ids in a row, and how many each has."""
        counts = np.zeros(len(starts), np.int64)
        found: list[tuple[np.ndarray, np.ndarray]] = []
        low = 0
        for width in WIDTHS:
            which = np.flatnonzero((lengths > low) & (lengths <= width))
            low = width
            if not len(which):
                continue
            column = np.arange(width)
            inside = column < lengths[which, None]
            raw = data[np.minimum(starts[which, None] + column, len(data) - 1)]
            parts = np.where(inside, self.inner[raw], np.int32(-1))
            end = lengths[which] - 1
            row = np.arange(len(which))
            parts[row, end] = self.final[raw[row, end]]
            merged = self.merge_short(parts)
            used = merged >= 0
            counts[which] = used.sum(axis=1)
            found.append((which, merged[used]))
        for i in np.flatnonzero(lengths > low):
            raw = data[starts[i]:starts[i] + lengths[i]]
            ids = self.merge_long([*self.inner[raw[:-1]].tolist(), int(self.final[raw[-1]])])
            counts[i] = len(ids)
            found.append((np.array([i]), np.array(ids, np.int32)))
        ids = np.zeros(counts.sum(), np.uint32)
        first = np.cumsum(counts) - counts
        for which, part in found:
            ids[ragged(first[which], counts[which])] = part
        return ids, counts

    # -- texts ---------------------------------------------------------------------------

    def word_starts(self, code: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where words begin, and which characters belong to none.

        Words are runs of letters, of numbers or of other signs, and the endings 's, 't, 're,
        've, 'm, 'll and 'd. In byte-level vocabularies one space before a word belongs to it
        and other white space makes words too; with word ends, white space is dropped and each
        number is a word.
        """
        kind = character_kinds()[code]
        space = kind == SPACE
        start = first.copy()
        start[1:] |= kind[1:] != kind[:-1]
        if self.word_end:
            start |= kind == NUMBER
        else:
            last = np.zeros(len(code), bool)
            last[:-1] = space[:-1] & ~space[1:] & ~first[1:]
            start |= last
            start[1:] &= ~(last[:-1] & (code[:-1] == 0x20))
        quote = np.flatnonzero(start & (code == ord("'")))
        if len(quote):
            padded = np.append(np.where(first, 0, code), [0, 0, 0])
            begins = np.append(first, [True, True, True])
            one, two = padded[quote + 1], padded[quote + 2]
            one[begins[quote + 1]] = 0
            two[begins[quote + 2]] = 0
            size = np.isin(one, [ord(c) for c in "stmd"]).astype(np.int64)
            for a, b in ("re", "ve", "ll"):
                size[(one == ord(a)) & (two == ord(b))] = 2
            quote, size = quote[size > 0], size[size > 0]
            start[quote + 1] = False
            rest = quote + 1 + size
            start[rest[rest < len(code)]] = True
        return start, space if self.word_end else np.zeros(len(code), bool)

    def normalized(self, text: str) -> str:
        """Composed and in lower case where the vocabulary has word ends; else as it is."""
        if not self.word_end:
            return text
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if not text.isascii():
            capital, small = new_capitals()
            if capital.search(text):
                text = text.translate(small)
        return text

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offsets at which each text's ids begin and end."""
        parts, owner, special = [], [], []
        for i, text in enumerate(texts):
            for part in self._around_specials(text) if any(s in text for s in self.specials) else [text]:
                pieces = [""] if isinstance(part, int) else map(self.normalized, cut_at_words(part))
                for piece in pieces:
                    parts.append(piece)
                    special.append(part if isinstance(part, int) else -1)
                    owner.append(i)
        encoded = [self._encode_parts(group) for group in grouped(parts)] or [(np.zeros(0, np.uint32), np.zeros(0, np.int64))]
        ids, counts = (np.concatenate(arrays) for arrays in zip(*encoded))
        special, owner = np.array(special, np.int64), np.array(owner, np.int64)
        if (special >= 0).any():
            ids = np.insert(ids, (np.cumsum(counts) - counts)[special >= 0], special[special >= 0])
            counts = counts + (special >= 0)
        totals = np.bincount(owner, weights=counts, minlength=len(texts)).astype(np.int64)
        return ids, np.concatenate([[0], np.cumsum(totals)])

    def _around_specials(self, text: str) -> Iterator[str | int]:
        """The text's parts, with the id in place of each special token's string."""
        at = 0
        for token in self.special.finditer(text):
            if token.start() > at:
                yield text[at:token.start()]
            yield self.specials[token[0]]
            at = token.end()
        if at < len(text):
            yield text[at:]

    def _encode_parts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        whole = "".join(texts)
        if not whole:
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        data = np.frombuffer(whole.encode(), np.uint8)
        # The first bytes of characters; each begins a new code point.
        places = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        code = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
        size = np.fromiter(map(len, texts), np.int64, len(texts))
        begin = np.cumsum(size) - size
        first = np.zeros(len(code), bool)
        first[begin[size > 0]] = True
        start, dropped = self.word_starts(code, first)
        at = np.flatnonzero(start)
        end = np.append(at[1:], len(code))
        kept = ~dropped[at]
        at, end = at[kept], end[kept]
        starts, ends = places[at], places[end]
        hashes = SubstringHashes(data).at(starts, ends)
        _, one, word = np.unique(hashes, return_index=True, return_inverse=True)
        # Words that only share their hash with another are encoded on their own.
        other = np.flatnonzero(~equal_substrings(data, starts, ends, starts[one][word], ends[one][word]))
        word[other] = len(one) + np.arange(len(other))
        one = np.append(one, other)
        ids, counts = self.encode_words(data, starts[one], (ends - starts)[one])
        first_id = np.cumsum(counts) - counts
        every = ids[ragged(first_id[word], counts[word])]
        # How many ids the words of each text have.
        total = np.concatenate([[0], np.cumsum(counts[word])])
        edge = np.searchsorted(at, np.append(begin, len(code)))
        return every, np.diff(total[edge])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all decoded texts in a row, and the offsets of each text in them."""
        lengths = self.piece_lengths[ids]
        total = np.concatenate([[0], np.cumsum(lengths)])
        return self.piece_bytes[ragged(self.piece_starts[ids], lengths)], total[offsets]


@functools.cache
def encoder(path: str) -> BytePairEncoder:
    """The encoder of a tokenizer file, loaded once per Python process."""
    return BytePairEncoder(path)


def binary_column(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow column whose rows are the runs of ``data`` between byte offsets."""
    return pa.Array.from_buffers(kind, len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def encode_documents(documents: DataFrame, tokenizer: str, decoded: bool = False) -> DataFrame:
    """The token ids of every whole text, and on request what they decode to.

    ``documents`` needs doc_id and text; other columns are left aside, and each row gives one
    row, repeated ones too. Null counts as the empty text, which has no ids. Returns doc_id,
    n_tokens, ids (little-endian unsigned 32-bit integers) and, if ``decoded``, decoded_text.
    ``tokenizer`` is the path of a tokenizer file that every executor has.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(tokenizer)
        for batch in batches:
            texts = batch.column("text")
            for first, _, ends in text_blocks(texts, PART_CHARACTERS):
                rows = len(ends) - 1
                ids, offsets = bpe.encode([t or "" for t in texts.slice(first, rows).to_pylist()])
                columns = {"doc_id": batch.column("doc_id").slice(first, rows), "n_tokens": pa.array(np.diff(offsets)),
                           "ids": binary_column(ids.astype("<u4"), offsets * 4, pa.binary())}
                if decoded:
                    columns["decoded_text"] = binary_column(*bpe.decode(ids, offsets), pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id bigint, n_tokens bigint, ids binary" + ", decoded_text string" * decoded
    return documents.select("doc_id", "text").mapInArrow(encode, schema)
