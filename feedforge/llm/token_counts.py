"""Token counts of a byte-level BPE vocabulary, by rank-synchronous merging.

Texts are split into pre-tokens as the vocabulary's own library does. Those
of words that a task hasn't met yet become one ragged array of symbols; in
each round every sequence merges all places of its lowest-ranked pair,
and the symbols that survive are its tokens. Such rounds would take
quadratic time on a very long pre-token, so those merge pair by pair.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import cache, cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from .flat import text_bytes, with_results

#: the byte-level split rule: contractions, then runs of letters, numbers, other signs and white space
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_RANK = np.iinfo(np.int32).max
#: words whose counts a worker remembers, and symbols merged at once
REMEMBERED, SYMBOLS_AT_ONCE = 1 << 20, 1 << 20
#: bytes of a pre-token beyond which it merges pair by pair
LONG_PIECE = 1 << 10
#: in place of the count of a word that touches other white space; below any sum of counts
TOUCHED = -(1 << 50)
FOLDER = "TOKENIZER_DIR"


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies:
    printable Latin-1 bytes stand for themselves, the others follow from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


@cache
def _newer_letters() -> frozenset[str]:
    """Characters that Python's Unicode tables don't have yet, but ``regex``
    takes for letters or numbers."""
    everything = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    return frozenset(c for c in regex.findall(r"[\p{L}\p{N}]", everything) if unicodedata.category(c) == "Cn")


class Vocabulary:
    """Merge ranks of a ``tokenizers`` JSON file, as sorted arrays."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            self.file = f.read()
        spec = json.loads(self.file)
        ids, merges = spec["model"]["vocab"], spec["model"]["merges"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in pairs], dtype=np.int64)
        self.byte_ids = np.array([ids.get(c, -1) for c in _byte_letters()], dtype=np.int64)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.newer = _newer_letters()

    @cached_property
    def rank_of(self) -> dict[int, int]:
        return dict(zip(self.keys.tolist(), self.ranks.tolist()))

    def surviving_of_one(self, piece: bytes) -> int:
        """How many symbols are left of one long piece. A heap holds its pairs by rank,
        then by place; those whose symbols have merged since are skipped."""
        left = len(piece)
        # one more symbol, in no pair, stands after the last and, as place -1, before the first
        symbols = [*self.byte_ids[np.frombuffer(piece, dtype=np.uint8)].tolist(), -1]
        before, after = list(range(-1, left)), [*range(1, left + 1), left]

        def pair(i: int) -> int:
            return symbols[i] << 32 | symbols[after[i]]

        heap = [(self.rank_of[k], i, k) for i in range(left) if (k := pair(i)) in self.rank_of]
        heapify(heap)
        while heap:
            rank, i, key = heappop(heap)
            if pair(i) == key:
                gone = after[i]
                symbols[i], symbols[gone], after[i] = int(self.merged[rank]), -1, after[gone]
                before[after[i]] = i
                left -= 1
                for j in (before[i], i):
                    if (k := pair(j)) in self.rank_of:
                        heappush(heap, (self.rank_of[k], j, k))
        return left

    def surviving(self, pieces: list[bytes]) -> np.ndarray:
        """How many symbols are left of each piece after all merges."""
        counts = np.zeros(len(pieces), dtype=np.int64)
        for i, piece in enumerate(pieces):
            if len(piece) > LONG_PIECE:
                counts[i] = self.surviving_of_one(piece)
        pieces = [p if len(p) <= LONG_PIECE else b"" for p in pieces]
        owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        symbols = self.byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        while len(symbols):
            pair = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            known = (self.keys[at] == pair) & (owner[:-1] == owner[1:])
            rank = np.append(np.where(known, self.ranks[at], NO_RANK), NO_RANK)
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(np.append(first, len(owner)))
            lowest = np.minimum.reduceat(rank, first)
            done = lowest == NO_RANK
            counts[owner[first[done]]] = sizes[done]
            take = (rank == np.repeat(lowest, sizes)) & (rank < NO_RANK)
            # of overlapping places, as in "aaa", every second one merges, from the left
            places = np.arange(len(take))
            run = np.maximum.accumulate(np.where(take & ~np.append(False, take[:-1]), places, 0))
            take &= (places - run) % 2 == 0
            symbols[take] = self.merged[rank[take]]
            stays = ~np.append(False, take[:-1]) & ~np.repeat(done, sizes)
            symbols, owner = symbols[stays], owner[stays]
        return counts


class Counter:
    """Counts the tokens of texts, remembering the words it has seen.

    Between two characters that aren't white space, a single space always
    begins a new pre-token. So the tokens of a word with the space before it
    don't depend on its neighbours, unless white space touches that space.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.split = regex.compile(SPLIT)
        self.special = regex.compile("|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True))) or r"(?!)")
        self.known: dict[str, int] = {}
        self.library = None

    def pieces(self, text: str) -> list[str]:
        """The text's pre-tokens. Letters newer than this Python are left to the
        vocabulary's library, whose tables decide."""
        if text.isascii() or self.vocabulary.newer.isdisjoint(set(text)):
            return self.split.findall(text)
        if self.library is None:
            from tokenizers import Tokenizer

            self.library = Tokenizer.from_str(self.vocabulary.file)
        return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def merged(self, texts: list[str]) -> list[int]:
        """The token count of each text, merged anew."""
        pieces = [self.pieces(t) for t in texts]
        distinct = list({p for own in pieces for p in own})
        encoded, counts = [p.encode() for p in distinct], {}
        part = np.cumsum([len(p) for p in encoded]) // SYMBOLS_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(distinct)]
        for a, b in zip(cuts, cuts[1:]):
            counts.update(zip(distinct[a:b], self.vocabulary.surviving(encoded[a:b]).tolist()))
        return [sum(map(counts.__getitem__, own)) for own in pieces]

    def count(self, texts: list[str | None]) -> list[int]:
        parts = [self.special.split(text) if text else [""] for text in texts]
        flat = [p for own in parts for p in own]
        words = [p.split(" ") for p in flat]
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = list({w for own in words for w in own[1:] if w not in self.known})
        plain = [w for w in new if w and not w[0].isspace() and not w[-1].isspace()]
        self.known.update(dict.fromkeys(new, TOUCHED))
        self.known.update(zip(plain, self.merged([" " + w for w in plain])))
        counts = [sum(map(self.known.__getitem__, own[1:])) for own in words]
        # a text's first word has no space before it; white space after it touches the next
        whole = [n < 0 or own[0][-1:].isspace() for n, own in zip(counts, words)]
        rest = iter(self.merged([p if w else own[0] for p, own, w in zip(flat, words, whole)]))
        counts = iter([next(rest) + (0 if w else n) for n, w in zip(counts, whole)])
        return [len(own) - 1 + sum(next(counts) for _ in own) for own in parts]


def count_tokens(docs: DataFrame, vocabulary_file: str, limit: int = 512) -> DataFrame:
    """``docs(text, ...)`` with ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit``, whether there are more than ``limit`` tokens.

    The counts equal those of the ``tokenizers`` library for a byte-level BPE
    file, without tokens that mark begin or end; a special token's own string
    inside a text is that one token. Null and empty texts have 0 tokens. New
    columns replace columns of the same names. The file is read on the driver.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary_file))
    counters: list[Counter] = []

    def count(part: pa.RecordBatch) -> list:
        if not counters:
            counters.append(Counter(vocabulary.value))
        tokens = np.array(counters[0].count(part.column("text").to_pylist()), dtype=np.int64)
        return [np.diff(text_bytes(part.column("text"))[1]), tokens, tokens > limit]

    return with_results(docs, "n_bytes long, n_tokens long, over_limit boolean", count)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and which exceed a 512-token window."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, os.path.join(os.environ[FOLDER], "byte_bpe_50k.json")).select("doc_id", "n_bytes", "n_tokens", "over_limit")
