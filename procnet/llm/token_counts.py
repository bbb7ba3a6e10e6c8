"""Count word pieces in linear time, without building them.

Greedy word pieces take the longest vocabulary entry at each point of a word. Trying ever
shorter entries costs time with the square of the word. Here the vocabulary is a trie whose
nodes carry a failure link: where matching goes on when no longer entry fits, and how many
pieces have then been completed. Each byte is looked at once, and only counts are added up.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

CACHE_WORDS = 1_000_000

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_NOT_MARKS = bytes(c for c in range(256) if c <= 0x20 or c >= 0x7F or chr(c).isalnum())


class PieceCounter:
    """Greedy piece counts for a vocabulary; any single byte is a piece as well."""

    def __init__(self, pieces: Iterable[bytes]):
        self._child: dict[int, int] = {}
        whole = [True]
        for piece in [bytes([c]) for c in range(256)] + [p for p in pieces if p]:
            node = 0
            for byte in piece:
                key = node << 8 | byte
                if key not in self._child:
                    self._child[key] = len(whole)
                    whole.append(False)
                node = self._child[key]
            whole[node] = True
        self._link, self._popped = [-1] * len(whole), [0] * len(whole)
        below: dict[int, list[tuple[int, int]]] = {}
        for key, node in self._child.items():
            below.setdefault(key >> 8, []).append((key & 255, node))
        level = [0]
        for parent in level:  # grows while it is read: nodes in order of depth
            for byte, node in below.get(parent, ()):
                level.append(node)
                if whole[node]:
                    self._link[node], self._popped[node] = 0, 1
                    continue
                link, popped = self._link[parent], self._popped[parent]
                while link << 8 | byte not in self._child:
                    popped += self._popped[link]
                    link = self._link[link]
                self._link[node], self._popped[node] = self._child[link << 8 | byte], popped
        self._cache: dict[bytes, int] = {}

    def count(self, word: bytes) -> int:
        """The number of pieces of one word."""
        node, pieces = 0, 0
        child, link, popped = self._child, self._link, self._popped
        for byte in word:
            while (to := child.get(node << 8 | byte)) is None:
                pieces += popped[node]
                node = link[node]
            node = to
        while node:
            pieces += popped[node]
            node = link[node]
        return pieces

    def text(self, text: str | None) -> tuple[int, int]:
        """Words and pieces of a text; a visible ASCII mark outside words is a piece."""
        body = (text or "").encode().lower()
        words, cache = _WORD.findall(body), self._cache
        try:
            pieces = sum(map(cache.__getitem__, words))
        except KeyError:
            if len(cache) > CACHE_WORDS:
                cache.clear()
            for word in {w for w in words if w not in cache}:
                cache[word] = self.count(word)
            pieces = sum(map(cache.__getitem__, words))
        return len(words), pieces + len(body.translate(None, _NOT_MARKS))


def vocabulary(path: str) -> list[bytes]:
    """The entries of a byte-level ``tokenizers`` file as bytes, without their end-of-word marks."""
    # Byte-level vocabularies write visible Latin-1 bytes as themselves and the others from U+0100 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in byte_of.values())}
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    end = model.get("end_of_word_suffix") or ""
    names = (name.removesuffix(end) if end else name for name in model["vocab"])
    return [bytes(byte_of[c] for c in name) for name in names if all(c in byte_of for c in name)]


@lru_cache(maxsize=1)
def _counter(path: str) -> PieceCounter:
    return PieceCounter(vocabulary(path))


def token_counts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, words and greedy word pieces (``n_tokens``) of every text of ``documents``.

    ``tokenizer`` is the path of a byte-level ``tokenizers`` file. Case of A-Z does not
    matter. Null and empty texts count 0; rows that repeat are each counted.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        for batch in batches:
            sizes = [counter.text(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([s[i] for s in sizes], pa.int64()) for i in (0, 1))],
                ["doc_id", "n_words", "n_tokens"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(count, StructType([rows.schema["doc_id"], StructField("n_words", LongType()),
                                              StructField("n_tokens", LongType())]))
