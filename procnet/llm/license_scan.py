"""Find licence statements in texts by ordered signature rules.

A rule is a regular expression over the words of a text in lower case, one space apart. It
runs only on texts with a word that starts with its keyword. When detections overlap, one that lies within a
detection of the same or a higher priority is dropped: "gnu affero general public license"
is one AGPL statement, not a GPL statement as well. Base phrases are always reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

# Phrases that are reported wherever their words stand in a row, and their labels.
BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Label, start of a word in every match, expression for the name, and versions that get labels of their own.
LICENSES = [
    ("agpl", "affero", r"(?:gnu )?affero general public licen[cs]e", "3"),
    ("agpl", "agpl", r"(?:gnu )?agpl", "3"),
    ("apache", "apache", r"apache(?: software)?(?: licen[cs]e)?", "1 2"),
    ("artistic", "artistic", r"(?:perl )?artistic licen[cs]e", "1 2"),
    ("boost", "boost", r"boost software licen[cs]e", "1"),
    ("bsd-2-clause", "bsd", r"(?:2 clause|simplified|freebsd) bsd(?: licen[cs]e)?", ""),
    ("bsd-3-clause", "bsd", r"(?:3 clause|new|modified|revised) bsd(?: licen[cs]e)?", ""),
    ("bsd", "bsd", r"bsd(?: style)? licen[cs]e", ""),
    ("cc-by-nc-nd", "cc by", r"cc by nc nd", "2 3 4"),
    ("cc-by-nc-sa", "cc by", r"cc by nc sa", "2 3 4"),
    ("cc-by-nc", "cc by", r"cc by nc", "2 3 4"),
    ("cc-by-nd", "cc by", r"cc by nd", "2 3 4"),
    ("cc-by-sa", "cc by", r"cc by sa", "2 3 4"),
    ("cc-by", "creative", r"creative commons attribution", "2 3 4"),
    ("cc-by-sa", "creative", r"creative commons attribution share ?alike", "2 3 4"),
    ("cc-by-nc", "creative", r"creative commons attribution non ?commercial", "2 3 4"),
    ("cc-by-nd", "creative", r"creative commons attribution no ?deriv(?:ative)?s", "2 3 4"),
    ("cc0", "cc0", r"cc0", "1"),
    ("cddl", "cddl", r"cddl", "1"),
    ("cddl", "development", r"common development and distribution licen[cs]e", "1"),
    ("copyleft", "copyleft", r"copyleft", ""),
    ("epl", "eclipse", r"eclipse public licen[cs]e", "1 2"),
    ("eupl", "eupl", r"eupl", "1"),
    ("eupl", "european", r"european union public licen[cs]e", "1"),
    ("gfdl", "documentation", r"gnu free documentation licen[cs]e", "1"),
    ("gpl", "gnu", r"gnu(?: general public)? licen[cs]e", "1 2 3"),
    ("gpl", "gpl", r"(?:gnu )?gpl", "1 2 3"),
    ("isc", "isc licen", r"isc licen[cs]e", ""),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public licen[cs]e", "2 3"),
    ("lgpl", "library", r"gnu library general public licen[cs]e", "2"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl", "2 3"),
    ("mit", "mit licen", r"mit licen[cs]e", ""),
    ("mpl", "mozilla", r"mozilla public licen[cs]e", "1 2"),
    ("mpl", "mpl", r"mpl", "1 2"),
    ("odbl", "database", r"open database licen[cs]e", "1"),
    ("ofl", "font", r"(?:sil )?open font licen[cs]e", "1"),
    ("proprietary", "proprietary", r"proprietary(?: and confidential| software| licen[cs]e)", ""),
    ("public-domain", "domain", r"(?:released (?:in)?to|dedicated to|in) the public domain", ""),
    ("unlicense", "unlicense", r"unlicense", ""),
    ("wtfpl", "wtfpl", r"wtfpl", ""),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[cs]e", ""),
]

# SPDX identifiers as words: label, expression, and versions that get labels of their own.
IDENTIFIERS = [
    ("agpl", r"agpl", "3"),
    ("apache", r"apache", "1 2"),
    ("artistic", r"artistic", "1 2"),
    ("boost", r"bsl", "1"),
    ("bsd", r"(?:0bsd|bsd [14] clause)", ""),
    ("bsd-2-clause", r"bsd 2 clause", ""),
    ("bsd-3-clause", r"bsd 3 clause", ""),
    ("cc-by", r"cc by", "2 3 4"),
    ("cc-by-nc", r"cc by nc", "2 3 4"),
    ("cc-by-nc-nd", r"cc by nc nd", "2 3 4"),
    ("cc-by-nc-sa", r"cc by nc sa", "2 3 4"),
    ("cc-by-nd", r"cc by nd", "2 3 4"),
    ("cc-by-sa", r"cc by sa", "2 3 4"),
    ("cc0", r"cc0", "1"),
    ("cddl", r"cddl", "1"),
    ("epl", r"epl", "1 2"),
    ("eupl", r"eupl", "1"),
    ("gfdl", r"gfdl", "1"),
    ("gpl", r"gpl", "1 2 3"),
    ("isc", r"isc", ""),
    ("lgpl", r"lgpl", "2 3"),
    ("mit", r"mit", ""),
    ("mpl", r"mpl", "1 2"),
    ("odbl", r"odbl", "1"),
    ("ofl", r"ofl", "1"),
    ("unlicense", r"unlicense", ""),
    ("wtfpl", r"wtfpl", ""),
    ("zlib", r"zlib", ""),
]

# How a name is used, from the clearest statement to a mere mention: priority, confidence, expression.
STATEMENTS = [
    (4, 1.0, r"spdx licen[cs]e identifier {name}"),
    (3, 0.95, r"(?:is |are )?(?:re)?(?:licen[cs]ed|released|distributed|available|published) under (?:the )?(?:terms of )?(?:the |an? )?{name}"),
    (2, 0.8, r"(?:under|see|by) (?:the )?(?:terms of )?(?:the )?{name}"),
    (1, 0.6, r"{name}"),
]

# Statements about rights that name no licence: label, start of a word in every match, confidence, expression.
NOTICES = [
    ("copyright", "copyright", 0.5, r"copyright(?: c)? (?:1[89]|20)\d\d"),
    ("no-derivatives", "derivative", 0.5, r"no derivative works"),
    ("no-warranty", "warranty", 0.4, r"without (?:any )?warranty of any kind"),
    ("permissive", "permission", 0.7, r"permission is hereby granted free of charge"),
    ("permissive", "redistribution", 0.7, r"redistribution and use in source and binary forms"),
    ("reserved", "reproduced", 0.7, r"(?:may|must) not be reproduced without (?:prior |written )*permission"),
    ("reserved", "copied", 0.7, r"(?:may|must) not be copied without (?:prior |written )*permission"),
]


class Rule(NamedTuple):
    label: str
    keyword: bytes
    priority: int
    confidence: float
    find: re.Pattern[bytes]


def _rule(label: str, keyword: str, priority: int, confidence: float, words: str) -> Rule:
    return Rule(label, f" {keyword}".encode(), priority, confidence, re.compile(f" {words}(?= )".encode()))


def rules() -> list[Rule]:
    """Every signature: each licence, with and without a version, in each kind of statement."""
    out = [_rule(label, phrase, 1, 0.6, phrase) for phrase, label in BASE.items()]
    for label, keyword, name, versions in LICENSES:
        for priority, confidence, statement in STATEMENTS:
            out.append(_rule(label, keyword, priority, confidence, statement.format(name=name)))
            for version in versions.split():
                full = rf"{name}(?: version| v)? ?v?{version}(?: \d)?(?: only| or later)?"
                out.append(_rule(f"{label}-{version}", keyword, priority, confidence, statement.format(name=full)))
    # Short identifiers such as "mit" are words of their own elsewhere, so only this statement takes them without "license".
    under = r"licensed under (?:the )?(?:terms of )?(?:the |an? )?"
    for label, name, versions in IDENTIFIERS:
        out.append(_rule(label, "licensed under", 3, 0.95, under + name))
        for version in versions.split():
            out.append(_rule(f"{label}-{version}", "licensed under", 3, 0.95, rf"{under}{name} ?v?{version}(?: \d)?(?: only| or later)?"))
    return out + [_rule(label, keyword, 1, confidence, words) for label, keyword, confidence, words in NOTICES]


def identifier_rules() -> list[Rule]:
    """A signature for each SPDX identifier, with and without a version, inside an SPDX line."""
    out = []
    for label, name, versions in IDENTIFIERS:
        out.append(_rule(label, "spdx", 4, 1.0, name))
        for version in versions.split():
            out.append(_rule(f"{label}-{version}", "spdx", 4, 1.0, rf"{name} {version}(?: \d)?(?: only| or later)?"))
    return out


RULES = rules()
_IDENTIFIER_RULES = identifier_rules()
# An SPDX line: identifiers, known or not, joined by "or" and "and", each with an exception or none.
_OPERAND = (rf"(?:{'|'.join(sorted((i[1] for i in IDENTIFIERS), key=len, reverse=True))}|[^ ]+(?:(?: [^ ]+){{1,6}}?(?= (?:or|and) ))?)(?: \d+)*(?: only| or later)?"
            r"(?: with (?:[^ ]+ ){1,4}?exception(?: \d+)*)?")
_SPDX = re.compile(rf" spdx licen[cs]e identifier {_OPERAND}(?: (?:or|and) {_OPERAND})*(?= )".encode())
_KEYWORDS = {r.keyword for r in (*RULES, *_IDENTIFIER_RULES)}
_BASE = [(re.compile(f" {phrase}(?= )".encode()), label) for phrase, label in BASE.items()]
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def _places(find: re.Pattern[bytes], text: bytes) -> Iterator[tuple[int, int]]:
    """First word and end of each match; ``text`` has a space before every word and at its end."""
    word, at = 0, 0
    for match in find.finditer(text):
        word, at = word + text.count(b" ", at, match.start()), match.start()
        yield word, word + match[0].count(b" ")


def _identifiers(text: bytes) -> Iterator[tuple[int, int, Rule]]:
    """Detections of the identifiers in the SPDX lines of ``text``."""
    for first, line in zip((p[0] for p in _places(_SPDX, text)), _SPDX.finditer(text), strict=True):
        for rule in _IDENTIFIER_RULES:
            for start, end in _places(rule.find, line[0] + b" "):
                yield first + start, first + end, rule


def _unsuppressed(found: list[tuple[int, int, Rule]]) -> list[Rule]:
    """Rules of the detections that no other of at least their priority contains."""
    kept: list[Rule] = []
    # In order of start, wider first; the furthest end so far of each priority decides.
    ends: dict[int, int] = {}
    for first, end, rule in sorted(found, key=lambda d: (d[0], -d[1], -d[2].priority, d[2].label)):
        if all(e < end for p, e in ends.items() if p >= rule.priority):
            kept.append(rule)
        ends[rule.priority] = max(end, ends.get(rule.priority, 0))
    return kept


def scan(text: str | None) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels, labels and score of one text."""
    words = _WORD.findall((text or "").encode().lower())
    spaced = b" " + b" ".join(words) + b" "
    present = {k for k in _KEYWORDS if k in spaced}
    if not present:
        return len(words), 0, None, None, "", "", 0.0
    base = [(place[0], label) for find, label in _BASE for place in _places(find, spaced)]
    found = [(*place, rule) for rule in RULES if rule.keyword in present for place in _places(rule.find, spaced)]
    if b" spdx " in spaced:
        found += _identifiers(spaced)
    kept = _unsuppressed(found)
    starts, own = [b[0] for b in base], {b[1] for b in base}
    return (len(words), len(base), min(starts, default=None), max(starts, default=None), ",".join(sorted(own)),
            ",".join(sorted(own | {r.label for r in kept})), max((r.confidence for r in kept), default=0.0))


_FOUND = [("n_words", LongType(), pa.int64()), ("n_base", LongType(), pa.int64()), ("first_word", LongType(), pa.int64()),
          ("last_word", LongType(), pa.int64()), ("base_labels", StringType(), pa.string()),
          ("labels", StringType(), pa.string()), ("score", DoubleType(), pa.float64())]


def license_report(documents: DataFrame) -> DataFrame:
    """What ``scan`` finds in every text of ``documents`` (doc_id, text).

    A null or empty text has no words and no labels, and scores 0; rows that repeat are each scanned.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [scan(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([r[i] for r in rows], t) for i, (_, _, t) in enumerate(_FOUND))],
                ["doc_id", *(name for name, _, _ in _FOUND)])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(find, StructType([rows.schema["doc_id"], *(StructField(n, t) for n, t, _ in _FOUND)]))
