import os
import random

import pytest

from procnet.llm.license_scan import RULES, license_report, scan
from procnet.llm.token_counts import PieceCounter, token_counts, vocabulary


def longest_match(word, pieces):
    n = 0
    while word:
        word = word[max((k for k in range(1, len(word) + 1) if word[:k] in pieces), default=1):]
        n += 1
    return n


def test_piece_counts_equal_greedy_matching():
    rng = random.Random(1)
    for _ in range(60):
        pieces = {"".join(rng.choices("abc", k=rng.randint(1, 7))).encode() for _ in range(rng.randint(0, 30))}
        counter = PieceCounter(pieces)
        for _ in range(100):
            word = "".join(rng.choices("abcd", k=rng.randint(0, 25))).encode()
            assert counter.count(word) == longest_match(word, pieces)


def test_token_counts_of_texts(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(folder, "word_bpe_49k.json")
    pieces = {*vocabulary(path)}
    rows = [(1, "Hello, internationalisation!"), (2, None), (3, ""), (4, "x" * 5000), (4, "x" * 5000), (None, "é a-b")]
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_tokens int")
    got = sorted(map(tuple, token_counts(df, path).collect()), key=str)
    xs, word = longest_match(b"x" * 5000, pieces), longest_match(b"internationalisation", pieces)
    want = [(1, 2, 1 + word + 2), (2, 0, 0), (3, 0, 0), (4, 1, xs), (4, 1, xs),
            (None, 3, longest_match("é".encode(), pieces) + 3)]
    assert got == sorted(want, key=str)
    assert token_counts(df.where("false"), path).count() == 0


def test_licence_rules():
    assert len(RULES) > 200
    assert scan("Some CC-BY text, all rights\nreserved. CC BY") == (9, 3, 1, 7, "cc-by,reserved", "cc-by,reserved", 0.6)
    assert scan("released under the GNU Affero General Public License version 3")[4:6] == ("gpl", "agpl-3,gpl")
    assert scan("x is licensed under the Apache License, Version 2.0.")[5:] == ("apache-2", 0.95)
    assert scan("mit dem Hund, cc byte, small rights reserved") == (8, 0, None, None, "", "", 0.0)
    assert scan("see cc by nc sa 4.0")[4:6] == ("cc-by", "cc-by,cc-by-nc-sa-4")


def test_keywords_pass_every_text_that_a_rule_matches():
    for text, labels in (("Licensed under GPLv3", "gpl-3"), ("licensed under LGPLv2.1", "lgpl-2"), ("see MPLv2", "mpl-2"),
                         ("It must not be copied without permission", "reserved"),
                         ("It may not be reproduced without prior written permission", "reserved")):
        assert scan(text)[5] == labels, text


def test_spdx_identifiers():
    for line, labels in (
            ("MIT", "mit"), ("ISC", "isc"), ("Zlib", "zlib"), ("BSD-3-Clause", "bsd-3-clause"), ("AGPL-3.0-only", "agpl-3"),
            ("EPL-2.0", "epl-2"), ("Artistic-2.0", "artistic-2"), ("BSL-1.0", "boost-1"), ("OFL-1.1", "ofl-1"),
            ("Apache License 2.0", "apache-2"), ("(MIT OR Apache-2.0)", "apache-2,mit"), ("LicenseRef-Our-Own OR ISC", "isc"),
            ("GPL-2.0-or-later WITH Classpath-exception-2.0 AND BSD-2-Clause", "bsd-2-clause,gpl-2")):
        assert scan(f"# SPDX-License-Identifier: {line}\nimport os")[5:] == (labels, 1.0), line
    for text, labels in (("Licensed under AGPLv3", "agpl-3"), ("Licensed under MIT", "mit"), ("licensed under the EPL-2.0", "epl-2"),
                         ("licensed under BSD-3-Clause", "bsd-3-clause"), ("Licensed under the Apache License 2.0", "apache-2")):
        assert scan(text)[5:] == (labels, 0.95), text


def test_licence_report_of_odd_rows(spark):
    df = spark.createDataFrame([(1, None, 1), (1, "", 1), (None, "cc by " * 3000, 2)], "doc_id long, text string, score int")
    got = sorted(map(tuple, license_report(df).collect()), key=str)
    assert got == [(1, 0, 0, None, None, "", "", 0.0)] * 2 + [(None, 6000, 3000, 0, 5998, "cc-by", "cc-by", 0.6)]
    assert license_report(df.where("false")).count() == 0
