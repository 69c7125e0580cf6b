"""The secret scan against Python's own regular expressions.  All credentials here are made up for the tests."""

import hashlib
import re

from mailflow.llm.secrets import BASE_RULES, VENDOR_RULES, redact_secrets, scan_secrets, trigram_query
from tests.llm.odd_rows import documents, odd_documents

PLAIN = [("assign", BASE_RULES[0].pattern, 2, 6), ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24)]
HEX = "0123456789abcdef" * 2

TEXTS = [
    f'Été: TOKEN = "{HEX}" then api_key:abcdef and apikey = short',
    "secret: token: abcdefgh", "password=abc passwd=abcdef1 password='x/y+z=='", "AKIA" + "Q7" * 8 + " AKIAAKIA" + "B" * 15,
    f"🙂🙂 {HEX} {HEX[:23]} {HEX}g", "to ken sec ret pass word", "tokentokentoken=======", "ghp_" + "zQ" * 18 + ",xoxb-1234567890-abc",
    "ſecret=abcdefgh toKen=abcdefgh", "-----BEGIN RSA PRIVATE KEY-----",
]


def plain(text):
    spans = [(m.start(), n, m.end()) for n, (_, pattern, group, least) in enumerate(PLAIN)
             for m in re.finditer(pattern, text or "", re.ASCII) if len(m[group]) >= least]
    joined = ",".join(f"{PLAIN[n][0]}:{a}:{b}" for a, n, b in sorted(spans))
    return (*[sum(n == k for _, n, _ in spans) for k in range(3)], hashlib.sha256(joined.encode()).hexdigest()), joined


def rows(df):
    return sorted((tuple(r)[:5] for r in df.collect()), key=repr)


def test_same_places_as_plain_search(spark):
    # Python folds two non-ASCII letters to s and k; the expressions mean ASCII letters alone.
    texts = [t for t in TEXTS if "ſ" not in t]
    got = scan_secrets(documents(spark, texts))
    assert rows(got) == sorted(((i, *plain(t)[0]) for i, t in enumerate(texts)), key=repr)
    spans = {r.doc_id: r.spans for r in got.collect()}
    assert all(set(plain(t)[1].split(",")) <= set(spans[i].split(",")) or not plain(t)[1] for i, t in enumerate(texts))
    assert spans[7] == "github:0:40,slack:41:60" and spans[8] == "private_key:0:31"


def test_odd_rows(spark):
    docs = odd_documents(spark, "The token = abcdef12 is old.", extra="kinds")
    assert rows(scan_secrets(docs)) == sorted(((r.doc_id, *plain(r.text)[0]) for r in docs.collect()), key=repr)
    assert scan_secrets(docs.limit(0)).count() == 0


def test_trigram_queries():
    assert trigram_query("AKIA[A-Z0-9]+") == [[frozenset({"aki", "kia"})]]
    assert trigram_query("[0-9a-f]{24,}") == [] and trigram_query("ab|abcd") == []
    assert trigram_query("(abc)+x?def") == [[frozenset({"abc"})], sorted([frozenset({"def"})])]
    assert {min(s) for s in trigram_query(BASE_RULES[0].pattern)[0]} >= {"ken", "cre"}
    for rule in BASE_RULES + VENDOR_RULES:
        for text in TEXTS:
            for m in re.finditer(rule.pattern, text, re.ASCII):
                if m[0].isascii():
                    assert all(any(all(g in m[0].lower() for g in s) for s in clause) for clause in trigram_query(rule.pattern))


def test_redaction_keeps_all_else(spark):
    docs = documents(spark, TEXTS + [None, "Nothing here."], extra="kinds")
    got = {r.doc_id: r for r in redact_secrets(docs).collect()}
    assert redact_secrets(docs).columns == docs.columns and len(got) == len(TEXTS) + 2
    assert got[0].text == "Été: [assign]\" then [assign] and apikey = short"
    assert got[10].text is None and got[11].text == "Nothing here." and got[1].text == "secret: token: abcdefgh"
    assert got[4].text == f"🙂🙂 [hex] {HEX[:23]} [hex]g"
