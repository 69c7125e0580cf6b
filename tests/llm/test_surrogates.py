"""Surrogates: what is found, format, coreference and distinctness.  All personal data here is made up for the tests."""

import re

import pytest

from mailflow.llm import surrogates
from mailflow.llm.surrogates import Surrogates, _luhn, find_entities, replace_personal_data
from tests.llm.odd_rows import documents, odd_documents

FOUND = [
    ("Write to Ann.Lee+x@mail2.example.com.", [("email", "ann.lee+x@mail2.example.com")]),
    ("Call +1 (736) 555-2678 or 736-555-2678 or 736 555 2678!", [("phone", "365552678")] * 3),
    ("Host 169.122.221.182, version 4.0. and 3.14 and 300.1.2.3", [("ip", "169.122.221.182")]),
    ("Card 4007 2767 6742 5961 or 4007276767425961", [("card", "4007276767425961")] * 2),
    ("IBAN DE89 3704 0044 0532 0130 00 in 2024", [("iban", "DE89370400440532013000")]),
    ("Mrs. Jane Miller met Mr Miller and Dr. Stone.", [("given_f", "jane"), ("surname", "miller"), ("surname", "miller"), ("surname", "stone")]),
    ("Smith is here. Mr Smith called. SMITH's smith said: Smithson", [("surname", "smith")] * 3),
    ("Dr. J. Smith, Mrs O'Brien and Prof J.R.R. Tolkien", [("surname", "smith"), ("surname", "brien"), ("surname", "tolkien")]),
    ("Mr John F. Kennedy: John, Kennedy", [("given_m", "john"), ("surname", "kennedy")] * 2),
    ("Mrs Smith-Jones or Ms Jones", [("surname", "smith"), ("surname", "jones"), ("surname", "jones")]),
    ("12 of 1000 rows in 2019-2020, token 2abc3ff2ca8fb1e4c565a0eb63815530a948bdde, 1,234,567,890", []),
]


@pytest.mark.parametrize("text, want", FOUND)
def test_finds(text, want):
    assert [(kind, value) for _, _, kind, value in find_entities(text)] == want


def test_stand_ins_keep_format_and_identity():
    own = Surrogates("k")
    for text, want in FOUND:
        new, n = own.replace(text, {})
        assert n == len(want) and own.replace(text, {}) == (new, n)
        again = find_entities(new)
        assert [kind for _, _, kind, _ in again] == [kind for kind, _ in want]
        assert len({v for *_, v in again}) == len(set(want)) and not {v for *_, v in again} & {v for _, v in want}
    shape = lambda t: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", t)))
    for text, _ in FOUND[:2] + FOUND[3:5]:
        assert shape(own.replace(text, {})[0]) == shape(text)
    assert own.replace(FOUND[0][0], {}) != Surrogates("other").replace(FOUND[0][0], {})
    assert _luhn("4111111111111111") and _luhn(own.identity("card", "4111111111111111"))
    assert own.identity("surname", "иванов").endswith("ко") and own.identity("given_f", "jane").endswith("na")


def test_later_mentions_get_the_same_stand_in():
    new, n = Surrogates("k").replace("Mr Smith called. Smith said that Mrs O'Brien and O'Brien's son left.", {})
    smith, again, brien, last = re.fullmatch(r"Mr (\w+) called. (\w+) said that Mrs O'(\w+) and O'(\w+)'s son left.", new).groups()
    assert n == 4 and smith == again != "Smith" and brien == last != "Brien"


@pytest.mark.parametrize("sent", [100_000, 0])
def test_values_that_draw_the_same_try_again(spark, monkeypatch, sent):
    monkeypatch.setattr(surrogates, "MAX_SENT", sent)
    # Addresses this short leave few stand-ins, so many are drawn twice.
    mails = [f"{a}{b}@x.org" for a in "abcdefghij" for b in "0123456789"]
    texts = [f"From {m} to {mails[0]}" for m in mails] + ["Nobody."]
    rows = {r.doc_id: r for r in replace_personal_data(documents(spark, texts, extra="attempts"), "k").collect()}
    new = [re.findall(r"\S+@\S+", rows[i].text) for i in range(100)]
    assert len({n[0] for n in new}) == 100 and {n[1] for n in new} == {new[0][0]}
    assert not {n[0] for n in new} & set(mails) and rows[100].text == "Nobody." and rows[100].attempts == "own"


def test_odd_rows(spark):
    docs = odd_documents(spark, "Ask ann@example.org twice.", extra="n_replaced")
    out = replace_personal_data(docs, "k")
    rows = sorted(out.collect(), key=lambda r: (str(r.doc_id), r.n_replaced))
    assert set(out.columns) == set(docs.columns) and [r.n_replaced for r in rows] == [0, 0, 0, 1, 1, 3000, 1]
    assert rows[0].text is None and rows[3].text == rows[4].text == rows[6].text != "Ask ann@example.org twice."
    assert replace_personal_data(docs.limit(0), "k").count() == 0
