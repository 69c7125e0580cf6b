"""Language identification: held-out accuracy, codeword distance and odd rows."""

import os
import zlib

import numpy as np
import pytest

from mailflow.llm import jobs
from mailflow.llm.languages import codewords, identify_languages, learn_languages
from tests.llm.odd_rows import odd_documents


@pytest.fixture(scope="module")
def model(spark):
    texts = {"en": "the cat and the dog were in the house with that other thing",
             "de": "der Hund und die Katze sind nicht in dem Haus geblieben",
             "fr": "le chien et la souris étaient dans une grande maison avec eux"}
    rows = [(lang, " ".join(np.random.default_rng(i).permutation(t.split()))) for i in range(30) for lang, t in texts.items()]
    return learn_languages(spark.createDataFrame(rows, "lang string, text string"))


@pytest.mark.parametrize("count", [2, 3, 4, 5, 9, 40])
def test_codewords_differ_in_several_bits(count):
    code = codewords(count).astype(int)
    apart = (code.shape[1] - code @ code.T) // 2
    assert len(code) == count and apart[np.triu_indices(count, 1)].min() >= (1 if count == 2 else 2)


def test_held_out_accuracy(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = jobs.language_id(spark, root).collect()
    assert len(rows) == len(truth)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    held = [r for r in rows if r.held_out and truth[r.doc_id]]
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in held]) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)


def test_prediction_ignores_neighbours_and_rejects_letterless(spark, model):
    docs = odd_documents(spark, "Where were the dog and the cat?", extra="lang_pred")
    got = {(r.doc_id, r.lang_pred) for r in identify_languages(docs, model).collect()}
    assert got == {(None, "en"), (1, "und"), (2, "und"), (3, "und"), (4, "en"), (5, "en")}
    few = spark.createDataFrame([(1, "12 + 3 = … ?"), (2, "a"), (3, "der Hund"), (4, "中文")], "doc_id long, text string")
    got = {r.doc_id: r for r in identify_languages(few, model).collect()}
    assert got[1].lang_pred == "und" and got[3].lang_pred == "de" and got[2].lang_pred != "und"
    assert got[2].lang_ambiguous and not got[3].lang_ambiguous
    assert identify_languages(docs.limit(0), model).count() == 0


def test_nothing_to_learn(spark):
    docs = odd_documents(spark)
    assert {r.lang_pred for r in identify_languages(docs, learn_languages(docs.limit(0))).collect()} == {"und"}
    assert {r.lang_pred for r in identify_languages(docs, learn_languages(docs)).collect()} == {"en", "und"}


def test_rare_language_is_learned_among_many_rows(spark):
    many = [("en", f"the cat and the dog were in house number {i}") for i in range(20_000)]
    rare = [("de", f"der Hund und die Katze sind nicht in Haus {i}") for i in range(5)]
    model = learn_languages(spark.createDataFrame(many + rare, "lang string, text string"), max_rows=500)
    assert model.languages == ["de", "en"]
