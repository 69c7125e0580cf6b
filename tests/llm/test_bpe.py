"""BPE against the tiktoken library and as an exact round trip."""

import hashlib
import os

import pytest
import tiktoken
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mailflow.llm import bpe, jobs
from tests.llm.odd_rows import documents, odd_documents


def load(name):
    vocabulary = bpe.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return vocabulary, tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.tokens, special_tokens={})


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def tokenizer(request):
    return load(request.param)


TEXTS = [None, "", " ", "  two  spaces \n\n", "<|endoftext|> is text", "It's they'll DON'T", "naïve café ñandú 中文字符 🙂🙂",
         "a" * 3001, "=-" * 400, "abcabd" * 300, "\x00\x01\t", "x1234567890 + 3.14", " " * 500 + "end"]


def coded(spark, docs, vocabulary):
    ids = docs.select("doc_id", "text", bpe.encode("text", vocabulary).alias("ids"))
    rows = ids.select("*", bpe.decode("ids", vocabulary).alias("bytes")).collect()
    both = docs.select("doc_id", "text", bpe.round_trip("text", vocabulary).alias("both")).select("doc_id", "text", "both.*")
    assert both.collect() == rows
    return rows


def test_same_ids_and_round_trip(spark, tokenizer):
    vocabulary, library = tokenizer
    for docs in (documents(spark, TEXTS), odd_documents(spark, "Odd rows aren't rare.", extra="ids").drop("ids")):
        for row in coded(spark, docs, vocabulary):
            assert row.ids == library.encode_ordinary(row.text or ""), row.text
            assert bytes(row.bytes) == (row.text or "").encode()
    assert coded(spark, documents(spark, TEXTS).limit(0), vocabulary) == []


@settings(max_examples=150, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(words=st.lists(st.text(st.sampled_from("abcdeinorst é中=-"), min_size=1, max_size=200), min_size=1, max_size=5))
def test_both_merge_queries_agree_with_the_library(tokenizer, words):
    vocabulary, library = tokenizer
    encoder = bpe._WordEncoder(vocabulary)
    data = [w.encode() for w in words]
    want = [library._encode_single_piece(w) for w in data]
    for sql in (bpe.MERGE_WORDS, bpe.MERGE_LONG_WORDS):
        assert [[vocabulary.tokens[w]] if w in vocabulary.tokens else list(ids)
                for w, ids in zip(data, encoder.merge(data, sql))] == want


def test_digests_of_all_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    _, library = load("byte_bpe_50k.tiktoken")
    got = {r.doc_id: tuple(r)[1:] for r in jobs.bpe_round_trip(spark, root).collect()}
    for r in spark.read.parquet(f"{root}/documents.parquet").collect():
        ids, sha = library.encode_ordinary(r.text or ""), lambda b: hashlib.sha256(b).hexdigest()
        assert got.pop(r.doc_id) == (len(ids), sha(" ".join(map(str, ids)).encode()), sha((r.text or "").encode()))
    assert not got
