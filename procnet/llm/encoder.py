"""Fast exact token ids from a ``tokenizers`` file."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

# Texts repeat their words, so ids are kept per word. Beyond this many, words that no later
# batch uses again are forgotten.
CACHE_WORDS = 150_000

# A single space between two visible characters always starts a new pre-token in the
# vocabularies meant here, so the text may be cut there without changing any id.
_CUT = re.compile(r"(?<=\S) (?=\S)")
_ENDS_VISIBLY = re.compile(r".*\S", re.DOTALL).fullmatch
_PLAIN = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+").fullmatch


class TextEncoder:
    """Encodes texts with a ``tokenizers`` vocabulary, each distinct word once.

    For vocabularies whose pre-tokenizer never joins a visible character and a following
    space (byte-level and word-end BPE) and keeps letters together; special tokens in a text
    are ordinary text.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._cache: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        # How a word of Latin letters reaches the model: letter by letter, after what a space becomes.
        self._letters = {i: self._pre_token(chr(i)) for i in range(256) if _PLAIN(chr(i))}
        self._space = self._pre_token(" a").removesuffix("a")

    def _pre_token(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        text = normalizer.normalize_str(text) if normalizer else text
        return "".join(part for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def _learn(self, words: set[str]) -> None:
        if len(self._cache) > CACHE_WORDS:
            self._older, self._cache = self._cache, {}
        cache, older = self._cache, self._older
        new = words.difference(cache)
        again = new.intersection(older)
        cache.update((w, older[w]) for w in again)
        tokenize, letters, space = self._tokenizer.model.tokenize, self._letters, self._space
        marked: dict[str, tuple[str, str]] = {}
        for word in new.difference(again):
            # A letter and a following mark are always apart, so "word," is "word" and ",".
            stem = word.rstrip(".,;:!?")
            if _PLAIN(stem):
                ids = array("I", [t.id for t in tokenize(space + stem.translate(letters))]).tobytes()
                if stem == word:
                    cache[word] = ids
                else:
                    marked[word] = ids, word[len(stem):]
            # A word that touches other white space depends on its neighbours and is left out.
            elif word and not word[0].isspace() and not word[-1].isspace():
                marked[word] = b"", " " + word
        rest = list({text for _, text in marked.values()})
        found = dict(zip(rest, self._encode(rest), strict=True))
        cache.update((word, ids + found[text]) for word, (ids, text) in marked.items())

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers (null: none)."""
        split = [(t or "").split(" ") for t in texts]
        firsts = self._encode([s.pop(0) for s in split])
        self._learn(set().union(*split))
        out = []
        for text, words, first in zip(texts, split, firsts, strict=True):
            try:
                if words and not _ENDS_VISIBLY(text[:text.index(" ")]):
                    raise KeyError
                out.append(first + b"".join(map(self._cache.__getitem__, words)))
            except KeyError:
                out.append(self._careful(text))
        return out

    def _careful(self, text: str) -> bytes:
        first, *rest = _CUT.split(text)
        found = self._encode([first])
        known = [self._cache.get(w) for w in rest]
        missing = [i for i, ids in enumerate(known) if ids is None]
        for i, ids in zip(missing, self._encode([" " + rest[i] for i in missing]), strict=True):
            known[i] = ids
        return b"".join(found + known)


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of ``path``, one per Python worker."""
    return TextEncoder(path)
