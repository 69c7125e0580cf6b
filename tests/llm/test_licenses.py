"""The license scan against a plain search for the phrases' words."""

import re

from mailflow.llm.licenses import PHRASES, scan_licenses
from tests.llm.odd_rows import documents, odd_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(text):
    """Word count, places and labels of the phrases by comparing words."""
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for label, phrase in PHRASES.items() for n in [len(phrase.split())]
             for i in range(len(words)) if words[i : i + n] == phrase.split()]
    places = [i for i, _ in found]
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(
        sorted({label for _, label in found}))


TEXTS = [
    "Released UNDER the MIT-license. Later: under the MIT License; under the mit licenses",
    "Licensed under CC BY-NC 4.0. Apache License, Version 2.0! cc by nc cc by nc",
    "under the mit", "license", "cc by", "nc", "été über under the mit license ñ", "x" * 5000 + " cc by nc", "cc by nc" * 3,
    "This work is licensed under the GNU General Public License, version 3.",
    "Permission is hereby granted, free of any charge, to any person obtaining a copy of this software and associated "
    "documentation files",
    "GNU General Public " * 4,
]


def rows(df):
    return sorted(((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in df.collect()),
                  key=repr)


def test_phrases_match_plain_search(spark):
    got = scan_licenses(documents(spark, TEXTS))
    assert rows(got) == sorted(((i, *plain(t)) for i, t in enumerate(TEXTS)), key=repr)
    labels = {r.doc_id: (r.labels, r.score) for r in got.collect()}
    assert labels[9] == ("gpl-3", 1.0)
    assert labels[11][0] == "" and labels[11][1] < 0.8
    assert labels[10][0] == "mit" and 0.8 <= labels[10][1] < 1
    assert labels[1][0] == "apache-2,cc-by-nc" and labels[3] == ("", 0.0)


def test_odd_rows(spark):
    docs = odd_documents(spark, "Take it under the MIT license, all of it.", extra="labels")
    want = sorted(((r.doc_id, *plain(r.text)) for r in docs.collect()), key=repr)
    assert rows(scan_licenses(docs)) == want
    assert scan_licenses(docs.limit(0)).count() == 0
