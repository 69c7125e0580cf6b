"""Byte-level BPE encoding and decoding with DuckDB queries inside each task.

A text is cut into words by the tokenizer's split pattern.  Each distinct word of a
task becomes rows of (word, position, token), one per byte.  A recursive query joins
neighbouring tokens to the merge table and contracts the leftmost pair of the lowest
rank in every word, until no pair of any word can be merged.  Decoding joins token ids
to their bytes and puts them together with an ordered aggregate.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from mailflow.llm import textbytes as tb

#: How texts are cut into words before merging: contractions, words, numbers, symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A task forgets its words once it knows this many, which bounds its memory.
MAX_WORDS = 1_000_000
#: Positions merged in one query.
QUERY_POSITIONS = 100_000
#: Longer words, in bytes, are merged by the query that keeps only the newest state of each position.
LONG_WORD = 128

# Each round repeats the words that still change; a word's last round is its result.
MERGE_WORDS = """
WITH RECURSIVE parts(word, pos, token, next, round) AS (
    SELECT word, pos, token, next, 0 FROM bytes
    UNION ALL (
    WITH pairs AS (
        SELECT x.word, x.pos, x.next, y.next AS after, rank
        FROM parts x JOIN parts y ON x.next = y.pos JOIN merges ON first = x.token AND second = y.token),
    lowest AS (SELECT word, min(rank::BIGINT << 32 | pos) AS best FROM pairs GROUP BY word),
    chosen AS (SELECT pairs.* FROM pairs JOIN lowest ON pairs.word = lowest.word AND pos = (best & 4294967295)::INT)
    SELECT p.word, p.pos, CASE WHEN p.pos = c.pos THEN rank ELSE token END,
           CASE WHEN p.pos = c.pos THEN after ELSE p.next END, round + 1
    FROM parts p JOIN chosen c ON p.word = c.word WHERE p.pos <> c.next))
SELECT word, token FROM parts JOIN (SELECT word, max(round) AS round FROM parts GROUP BY word) USING (word, round)
ORDER BY pos
"""

# The same for words of any length: all places of a word's lowest pair are contracted in one
# round, every other one where they overlap, and only changed positions are written.
MERGE_LONG_WORDS = """
WITH RECURSIVE parts(word, pos, token) USING KEY (word, pos) AS (
    SELECT word, pos, token FROM bytes
    UNION (
    WITH live AS (
        SELECT p.word, p.pos, p.token FROM recurring.parts p SEMI JOIN parts USING (word) WHERE p.token IS NOT NULL),
    neighbours AS (
        SELECT *, lead(token) OVER w AS other, lead(pos) OVER w AS next
        FROM live WINDOW w AS (PARTITION BY word ORDER BY pos)),
    pairs AS (SELECT word, pos, next, rank FROM neighbours JOIN merges ON first = token AND second = other),
    lowest AS (
        SELECT *, lag(next) OVER (PARTITION BY word ORDER BY pos) IS DISTINCT FROM pos AS opens
        FROM pairs SEMI JOIN (SELECT word, min(rank) AS rank FROM pairs GROUP BY word) USING (word, rank)),
    runs AS (SELECT *, max(CASE WHEN opens THEN pos END) OVER (PARTITION BY word ORDER BY pos) AS head FROM lowest)
    SELECT word, unnest([pos, next]), unnest([rank, NULL]) FROM runs WHERE (pos - head) // (next - pos) % 2 = 0))
SELECT word, token FROM parts WHERE token IS NOT NULL ORDER BY pos
"""

DECODE = """
SELECT text, unhex(string_agg(hex, '' ORDER BY place)) AS bytes, count(*) AS n
FROM tokens JOIN vocabulary USING (token) GROUP BY text ORDER BY text
"""


@dataclass
class Vocabulary:
    """Token ranks of a byte-level BPE: the bytes of every token and the pairs that make it."""

    tokens: dict[bytes, int]
    merges: np.ndarray

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a rank file: a base64 token and its rank on every line."""
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        return cls.of(ranks)

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> Vocabulary:
        merges = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t))
                  if t[:i] in ranks and t[i:] in ranks]
        return cls(ranks, np.array(merges, np.int32).reshape(-1, 3))


def _connect() -> duckdb.DuckDBPyConnection:
    return duckdb.connect(config={"threads": 1, "memory_limit": "512MB", "temp_directory": ""})


class _WordEncoder:
    """The words a task has met, with the ids of each."""

    def __init__(self, vocabulary: Vocabulary):
        self.tokens = vocabulary.tokens
        self.bytes = np.array([self.tokens[bytes([b])] for b in range(256)], np.int32)
        self.db = _connect()
        pairs = pa.table(dict(zip(("first", "second", "rank"), vocabulary.merges.T)))
        self.db.register("pairs", pairs)
        self.db.execute("CREATE TABLE merges AS SELECT * FROM pairs")
        self.db.unregister("pairs")
        self.forget()

    def forget(self) -> None:
        self.words: dict[str, int] = {}
        self.ids, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def learn(self) -> None:
        """Encode the words added since the last call."""
        new = [w.encode() for w in islice(reversed(self.words), len(self.words) - len(self.sizes))][::-1]
        found: list[np.ndarray | list[int] | None] = [None if (t := self.tokens.get(w)) is None else [t] for w in new]
        open_ = [i for i, ids in enumerate(found) if ids is None]
        for sql, part in ((MERGE_WORDS, [i for i in open_ if len(new[i]) <= LONG_WORD]),
                          (MERGE_LONG_WORDS, [i for i in open_ if len(new[i]) > LONG_WORD])):
            ends = np.cumsum([len(new[i]) for i in part])
            first = 0
            while first < len(part):
                done = ends[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(ends, done + QUERY_POSITIONS, "right")))
                for i, ids in zip(part[first:last], self.merge([new[i] for i in part[first:last]], sql)):
                    found[i] = ids
                first = last
        self.sizes = np.r_[self.sizes, np.fromiter(map(len, found), np.int64, len(found))]
        self.ids = np.concatenate([self.ids, *found]).astype(np.int32) if found else self.ids
        self.starts = np.cumsum(self.sizes) - self.sizes

    def lists(self, words: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
        """The ids of texts that consist of the given words, ``sizes`` words each."""
        length = self.sizes[words]
        ends = np.r_[0, np.cumsum(length)]
        at = np.arange(ends[-1])
        at += np.repeat(self.starts[words] - ends[:-1], length)
        offsets = ends[np.r_[0, np.cumsum(sizes)]]
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(self.ids[at]))

    def merge(self, words: list[bytes], sql: str) -> list[np.ndarray]:
        data = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        pos = np.arange(len(data), dtype=np.int32)
        after = pos + 1
        after[np.cumsum(sizes) - 1] = -1
        self.db.register("bytes", pa.table({"word": np.repeat(np.arange(len(words), dtype=np.int32), sizes), "pos": pos,
                                            "token": self.bytes[data], "next": after}))
        out = self.db.execute(sql).to_arrow_table()
        self.db.unregister("bytes")
        return np.split(out["token"].to_numpy(), np.cumsum(np.bincount(out["word"].to_numpy(), minlength=len(words)))[:-1])


class _Encoder(_WordEncoder):
    """Encodes columns of texts."""

    def __init__(self, vocabulary: Vocabulary, pattern: str):
        super().__init__(vocabulary)
        self.split = regex.compile(pattern).findall

    def ids_of(self, texts: pa.Array) -> pa.Array:
        """Ids of each text, block by block; a null text has none."""
        if len(self.words) > MAX_WORDS:
            self.forget()
        lists = [pa.array([], pa.list_(pa.int32()))]
        for block in tb.text_blocks(texts):
            parts, words = [self.split(t) for t in texts[block.rows].fill_null("").to_pylist()], self.words
            known = np.array([words.setdefault(w, len(words)) for part in parts for w in part], np.int32)
            self.learn()
            lists.append(self.lists(known, np.fromiter(map(len, parts), np.int64, len(parts))))
        return pa.concat_arrays(lists)


class _Decoder:
    """Decodes columns of ids."""

    def __init__(self, vocabulary: Vocabulary):
        self.db = _connect()
        self.db.register("given", pa.table({"token": pa.array(list(vocabulary.tokens.values()), pa.int32()),
                                            "hex": [t.hex() for t in vocabulary.tokens]}))
        self.db.execute("CREATE TABLE vocabulary AS SELECT * FROM given")
        self.db.unregister("given")

    def bytes_of(self, lists: pa.Array) -> pa.Array:
        """The bytes of each list of ids; null for null."""
        out: list[bytes | None] = [b"" if known else None for known in lists.is_valid().to_pylist()]
        ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        first = 0
        while first < len(lists):
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + QUERY_POSITIONS, "right")))
            tokens = lists[first:last].flatten()
            text = np.repeat(np.arange(first, last), np.diff(ends[first:last], prepend=done))
            self.db.register("tokens", pa.table({"text": text, "place": np.arange(len(tokens)), "token": tokens}))
            found = self.db.execute(DECODE).to_arrow_table()
            self.db.unregister("tokens")
            if sum(found["n"].to_pylist()) != len(tokens):
                raise ValueError("ids hold a number that is no token of the vocabulary")
            for i, data in zip(found["text"].to_pylist(), found["bytes"].to_pylist()):
                out[i] = data
            first = last
        return pa.array(out, pa.binary())


def encode(text: Column | str, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of a text as ``array<int>``, without special tokens; a null text has none."""

    @F.arrow_udf("array<int>")
    def encoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(vocabulary, pattern)
        for texts in columns:
            yield encoder.ids_of(texts)
        encoder.db.close()

    return encoded(text)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """The bytes that token ids stand for; null for null.  An id without a token is an error."""

    @F.arrow_udf("binary")
    def decoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(vocabulary)
        for lists in columns:
            yield decoder.bytes_of(lists)
        decoder.db.close()

    return decoded(ids)


def round_trip(text: Column | str, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN) -> Column:
    """Both at once, as ``struct<ids:array<int>,bytes:binary>``: the ids of a text and what they decode to."""

    @F.arrow_udf("struct<ids:array<int>,bytes:binary>")
    def coded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = _Encoder(vocabulary, pattern), _Decoder(vocabulary)
        for texts in columns:
            ids = encoder.ids_of(texts)
            yield pa.StructArray.from_arrays([ids, decoder.bytes_of(ids)], ["ids", "bytes"])
        encoder.db.close()
        decoder.db.close()

    return coded(text)
