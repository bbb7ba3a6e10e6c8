"""Piece ids of texts from a merge-type ``sentencepiece`` model, and texts from ids.

A text starts as single characters. An agenda holds every adjacent pair whose join is in the
vocabulary, best score first and leftmost first among equals; the pair on top is joined and
its new neighbours enter the agenda, until none is left. Characters that the vocabulary lacks
become the ids of their bytes.

Few vocabularies have pieces that go on from a visible character into white space, or from
letters into marks, so texts are cut there and each distinct word is worked out once. The agendas of short words are the
rows of a matrix that all take their best pair at once; a long word has a heap of its own.
For every Arrow batch the new words are also encoded by the ``sentencepiece`` library, and a
difference stops the job: it means that the model has a feature this encoder does not know.
"""

from __future__ import annotations

import bisect
import heapq
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procnet.llm.text_arrays import chunks, large_text

SPACE = "▁"
# The longest words that share a matrix, and how many of them.
MATRIX_LENGTH, MATRIX_WORDS = 32, 8192
# Words kept from batch to batch.
CACHE_WORDS = 200_000
# Bytes of text that are encoded together.
TEXT_BYTES = 4 << 20

# Ways to cut a text, finest first. One is safe if it leaves every piece of the model whole.
_CUTS = [re.compile(p, re.DOTALL) for p in
         (rf"{SPACE}*[^\W\d_¹²³]+|{SPACE}*(?:(?!{SPACE})[\W\d_¹²³])+|{SPACE}+", f"{SPACE}*[^{SPACE}]+|{SPACE}+", ".+")]


class PieceEncoder:
    """Encodes and decodes texts with one model file."""

    def __init__(self, path: str):
        import sentencepiece

        self._library = library = sentencepiece.SentencePieceProcessor(model_file=path)
        self._size = library.get_piece_size()
        self.end_id = library.eos_id()
        self._bytes: dict[int, int] = {}
        self._ids: dict[str, int] = {}
        for i in range(self._size):
            if library.is_byte(i):
                self._bytes[int(library.id_to_piece(i)[3:5], 16)] = i
            elif not library.is_control(i) and not library.is_unknown(i):
                self._ids[library.id_to_piece(i)] = i
        self._cost = {piece: -library.get_score(i) for piece, i in self._ids.items()}
        self._cut = next(cut.findall for cut in _CUTS if all(len(cut.findall(p)) == 1 for p in self._ids))
        self._words: dict[str, bytes] = {}

        # Symbols are piece ids, or the size of the vocabulary plus the code of a character.
        self._symbols = np.arange(0x110000, dtype=np.int64) + self._size
        for piece, i in self._ids.items():
            if len(piece) == 1:
                self._symbols[ord(piece)] = i
        pairs = [(self._symbol(piece[:cut]) << 32 | self._symbol(piece[cut:]), self._cost[piece], i)
                 for piece, i in self._ids.items() for cut in range(1, len(piece))
                 if self._is_symbol(piece[:cut]) and self._is_symbol(piece[cut:])]
        pairs.sort()
        self._pairs = np.array([p for p, _, _ in pairs] + [-1], np.int64)
        self._pair_cost = np.array([c for _, c, _ in pairs] + [np.inf])
        self._joined = np.array([i for _, _, i in pairs] + [-1], np.int64)
        self._pairs[-1] = np.iinfo(np.int64).max

    def _is_symbol(self, piece: str) -> bool:
        return len(piece) == 1 or piece in self._ids

    def _symbol(self, piece: str) -> int:
        return int(self._symbols[ord(piece)]) if len(piece) == 1 else self._ids[piece]

    def _price(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cost of joining each pair of symbols (infinite where it is no piece), and the piece."""
        pair = left << 32 | right
        at = np.searchsorted(self._pairs, pair)
        fits = (self._pairs[at] == pair) & (left >= 0) & (right >= 0)
        return np.where(fits, self._pair_cost[at], np.inf), self._joined[at]

    def merge_short(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of all words after joining their pairs in the order of the scores, end
        to end, and how many each word has."""
        lengths = np.array([len(w) for w in words])
        width = int(lengths.max()) + 1
        symbols = np.full((len(words), width), -1, np.int64)
        text = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols[np.arange(width) < lengths[:, None]] = self._symbols[text]
        cost, joined = self._price(symbols[:, :-1], symbols[:, 1:])
        done = np.full_like(symbols, -1)
        rows, places = np.arange(len(words)), np.arange(width)
        while len(rows):
            best = cost.argmin(axis=1)
            row = np.arange(len(rows))
            live = cost[row, best] < np.inf
            if not live.all():
                done[rows[~live]] = symbols[~live]
                rows, symbols, cost, joined, best = rows[live], symbols[live], cost[live], joined[live], best[live]
                row = np.arange(len(rows))
            symbols[row, best] = joined[row, best]
            # What follows the joined pair moves up by one place.
            move = np.minimum(places + (places > best[:, None]), width - 1)
            symbols = np.take_along_axis(symbols, move, axis=1)
            symbols[:, -1] = -1
            cost, joined = (np.take_along_axis(x, np.minimum(move[:, :-1], width - 2), axis=1) for x in (cost, joined))
            cost[:, -1] = np.inf
            for at in (np.maximum(best - 1, 0), best):
                cost[row, at], joined[row, at] = self._price(symbols[row, at], symbols[row, at + 1])
        return done[done >= 0], (done >= 0).sum(axis=1)

    def merge_long(self, word: str) -> np.ndarray:
        """The same for one word of any length."""
        cost, count = self._cost, len(word)
        parts: list[str | None] = list(word)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        agenda = [(cost[pair], i, pair) for i in range(count - 1) if (pair := word[i:i + 2]) in cost]
        heapq.heapify(agenda)
        while agenda:
            _, left, joined = heapq.heappop(agenda)
            right = after[left]
            # Entries whose sides have been joined to something else meanwhile are out of date.
            if parts[left] is None or right == count or parts[left] + parts[right] != joined:
                continue
            parts[left], parts[right] = joined, None
            end = after[left] = after[right]
            if end < count:
                before[end] = left
                if (pair := joined + parts[end]) in cost:
                    heapq.heappush(agenda, (cost[pair], left, pair))
            start = before[left]
            if start >= 0 and (pair := parts[start] + joined) in cost:
                heapq.heappush(agenda, (cost[pair], start, pair))
        return np.array([self._symbol(p) for p in parts if p is not None], np.int64)

    def _piece_ids(self, symbols: np.ndarray) -> list[int]:
        """Symbols as ids: characters without one become the ids of their bytes, or unknown."""
        out: list[int] = []
        for s in symbols.tolist():
            if s < self._size:
                out.append(s)
            elif self._bytes:
                out += [self._bytes[b] for b in chr(s - self._size).encode()]
            elif not out or out[-1] != self._library.unk_id():
                out.append(self._library.unk_id())
        return out

    def _merge(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids as 32-bit integers, checked against the library."""
        words = sorted(words, key=len)
        short = bisect.bisect_right(words, MATRIX_LENGTH, key=len)
        for first in range(0, short, MATRIX_WORDS):
            some = words[first:min(short, first + MATRIX_WORDS)]
            symbols, counts = self.merge_short(some)
            ends = np.cumsum(counts)
            rare = set(np.searchsorted(ends, np.flatnonzero(symbols >= self._size), "right").tolist())
            data, ends = symbols.astype(np.int32).tobytes(), (4 * ends).tolist()
            ids = [data[a:b] for a, b in zip([0, *ends], ends)]
            for i in rare:
                ids[i] = np.array(self._piece_ids(symbols[ends[i - 1] // 4 if i else 0:ends[i] // 4]), np.int32).tobytes()
            yield from self._checked(some, ids)
        for word in words[short:]:
            yield from self._checked([word], [np.array(self._piece_ids(self.merge_long(word)), np.int32).tobytes()])

    def _checked(self, words: list[str], ids: list[bytes]) -> Iterator[tuple[str, bytes]]:
        # The library puts white space before a text, as the words that start with it have.
        same = [(w, x) for w, x in zip(words, ids, strict=True) if w[0] == SPACE and len(w) > 1]
        library = self._library.encode([w[1:] for w, _ in same], num_threads=1)
        if np.fromiter(chain.from_iterable(library), np.int32).tobytes() != b"".join(x for _, x in same):
            raise ValueError(f"the library encodes some of these words otherwise: {[w for w, _ in same][:20]}")
        return zip(words, ids, strict=True)

    def _learn(self, words: set[str]) -> None:
        new = words - self._words.keys()
        if len(self._words) + len(new) > CACHE_WORDS:
            # What recurs is in every batch and so is kept.
            self._words = {w: self._words[w] for w in words - new}
        self._words.update(self._merge(list(new)))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        normal = self._library.normalize(texts)
        split = [self._cut(t) for t in normal]
        self._learn(set().union(*split))
        return [np.frombuffer(b"".join(map(self._words.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """The text of each array of ids, as the library gives it."""
        return self._library.decode([x.tolist() for x in ids], num_threads=1)


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of ``path``, one per Python worker."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``ids`` (the pieces of ``text`` and the model's end id) and ``decoded``.

    ``decoded`` is what the ids stand for: the text as the model's normaliser leaves it. A
    null or empty text has the end id only. Every row is encoded, repeated ones each time;
    other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        end = np.array([encoder.end_id], np.int32)
        for batch in batches:
            texts = large_text(batch.column("text"))
            for first, stop, _, _ in chunks(texts, TEXT_BYTES):
                ids = encoder.encode([t or "" for t in texts.slice(first, stop - first).to_pylist()])
                ids = [np.concatenate([x, end]) for x in ids]
                bounds = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, stop - first),
                     pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids))),
                     pa.array(encoder.decode(ids), pa.string())], ["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>, decoded string")


def piece_report(docs: DataFrame, model: str) -> DataFrame:
    """Per document the number of its ids, and digests of the ids (as decimal numbers with
    single spaces between them) and of the decoded text."""
    return encode_pieces(docs, model).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
