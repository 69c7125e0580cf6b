"""Surrogates for personal data: keyed stand-ins of the same type, format, script and gender.

A person's data is replaced the same way wherever it stands, so texts still tell who is who,
and two values never get the same stand-in.  A stand-in is drawn from a keyed hash of the value
and an attempt number.  The distinct values of all texts are checked against each other: where two
draw the same stand-in, or one draws a value that really occurs, the later one tries again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailflow.llm.columns import unused_name
from mailflow.session import reliable_checkpoint

#: Forms of address, which also tell the gender; "" where they don't.
TITLES = {
    "m": "Mr|Monsieur|Herr|Herrn|Señor|Sr|Don|Signor|господин",
    "f": "Mrs|Ms|Miss|Madame|Mme|Frau|Señora|Sra|Doña|Signora|госпожа",
    "": "Dr|Prof",
}
#: Syllables and endings of made-up names, by script.
SYLLABLES = {
    "latin": "ba be da do fe ga hel jo ka la le lo ma me mi na ne no pa ra re ri ro sa se so ta te ti to va vi".split(),
    "cyrillic": "ба ве га да ди жа ка ки ла ле ма ми на не но па ра ри ро са се та ти то фе".split(),
}
ENDINGS = {("latin", "m"): "rn", ("latin", "f"): "na", ("latin", ""): "x", ("cyrillic", "m"): "ов", ("cyrillic", "f"): "ова",
           ("cyrillic", ""): "ко"}

_EMAIL = re.compile(r"[\w+-]+(?:\.[\w+-]+)*@[\w-]+(?:\.[\w-]+)+")
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_IP = re.compile(rf"(?<![\w.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\w|\.\d)")
_CARD = re.compile(r"(?<![\w+.-])\d(?:[ -]?\d){12,18}(?![\w-])")
_PHONE = re.compile(r"(?<![\w.-])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,4}(?![\w-])")
_IBAN = re.compile(r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?[A-Z\d]{1,3})?(?!\w)")
#: A capitalized word of a name; single letters, as in J. or O'Brien, are no words of their own.
_WORD = re.compile(r"(?<![^\W_])[^\W\d_a-zа-я][^\W\d_]+(?![^\W_])")
_INITIALS = r"(?:[^\W\d_a-zа-я](?:\. ?|-| ))*"
_PART = rf"{_INITIALS}(?:[^\W\d_]['’])?{_WORD.pattern}(?:[-'’]{_WORD.pattern})*"
_NAME = re.compile(rf"(?<!\w)({'|'.join(TITLES.values())})\.? ({_PART}(?: {_PART}){{0,2}})")
_GENDER = {title: gender for gender, titles in TITLES.items() for title in titles.split("|")}

#: Values that needed another attempt and are sent to every task; more of them are joined to their texts.
MAX_SENT = 100_000

Found = tuple[int, int, str, str]


def find_entities(text: str) -> list[Found]:
    """Start, end, kind and identity of personal data in a text, in order and without overlaps.

    The identity is the same for all spellings of one value: letter case of an address and separators
    of a number don't matter, nor does a phone number's prefix, which stays as it is.  Names are learned where they follow
    a title and found wherever the text has them with a capital letter; each word of a double name counts by itself, and
    initials stay as they are.
    """
    found: list[Found] = []
    if "@" in text:
        found += [(m.start(), m.end(), "email", m[0].lower()) for m in _EMAIL.finditer(text)]
    if re.search(r"\d", text):
        found += [(m.start(), m.end(), "ip", m[0]) for m in _IP.finditer(text)]
        found += [(m.start(), m.end(), "card", re.sub(r"\D", "", m[0])) for m in _CARD.finditer(text)]
        for m in _PHONE.finditer(text):
            digits = re.sub(r"\D", "", m[0])
            # Without a plus sign only numbers written in groups count.
            if 9 <= len(digits) <= 15 and (m[0][0] in "+(" or len(re.findall(r"\D+", m[0])) >= 2):
                found.append((m.start(), m.end(), "phone", digits[-9:]))
        found += [(m.start(), m.end(), "iban", m[0].replace(" ", "")) for m in _IBAN.finditer(text)]
    names: dict[str, str] = {}
    for m in _NAME.finditer(text):
        words = list(_WORD.finditer(text, m.start(2), m.end(2)))
        # The last name after a title is a surname, with all its words; those before it are given names.
        surname = m.start(2) + m[2].rfind(" ", 0, words[-1].start() - m.start(2)) + 1
        for word in words:
            kind = "surname" if word.start() >= surname else f"given_{_GENDER[m[1]]}"
            found.append((word.start(), word.end(), kind, word[0].lower()))
            if kind == "surname" or word[0].lower() not in names:
                names[word[0].lower()] = kind
    if names:
        # The same people are also mentioned without a title.
        titled = {start for start, *_ in found}
        found += [(m.start(), m.end(), names[m[0].lower()], m[0].lower()) for m in _WORD.finditer(text)
                  if m[0].lower() in names and m.start() not in titled]
    out: list[Found] = []
    for one in sorted(found, key=lambda f: (f[0], -f[1])):
        if not out or one[0] >= out[-1][1]:
            out.append(one)
    return out


class Surrogates:
    """Draws stand-ins with a secret key."""

    def __init__(self, key: str):
        self.key = hashlib.sha256(key.encode()).digest()

    def _draw(self, *parts: object) -> Callable[[int], int]:
        seed, state = "\0".join(map(str, parts)).encode(), [0, 0]

        def below(n: int) -> int:
            if state[1] < 1 << 32:
                state[0] += 1
                state[1] = int.from_bytes(hashlib.blake2b(seed + b"\0%d" % state[0], key=self.key, digest_size=32).digest())
            state[1], out = divmod(state[1], n)
            return out
        return below

    @staticmethod
    def _like(text: str, below: Callable[[int], int]) -> str:
        """Other letters and digits in the places of the given ones."""
        kinds = (("0123456789", str.isdigit), ("abcdefghijklmnopqrstuvwxyz", str.islower), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", str.isupper))
        return "".join(next((signs[below(len(signs))] for signs, fits in kinds if fits(c)), c) for c in text)

    def identity(self, kind: str, value: str, attempt: int = 0) -> str:
        """The stand-in for an identity, itself an identity of the same kind."""
        below = self._draw(kind, value, attempt)
        if kind == "email":
            name, domain = value.split("@")
            host, top = domain.rsplit(".", 1)
            # People of one domain stay together.
            return f"{self._like(name, below)}@{self._like(host, self._draw('domain', domain))}.{top}"
        if kind == "ip":
            return ".".join(str(1 + below(254)) for _ in range(4))
        if kind == "iban":
            account = self._like(value[4:], below)
            return f"{value[:2]}{98 - int(''.join(str(int(c, 36)) for c in account + value[:2] + '00')) % 97:02}{account}"
        if kind == "card":
            # The check digit is right if it was right before.
            new, last = value[0] + self._like(value[1:-1], below), below(10)
            return next(n for d in range(10) if _luhn(n := new + str((last + d) % 10)) == _luhn(value))
        if kind == "phone":
            return self._like(value, below)
        script = "cyrillic" if re.search("[а-я]", value) else "latin"
        syllables = SYLLABLES[script]
        gender = kind.partition("_")[2]
        return "".join(syllables[below(len(syllables))] for _ in range(2 + attempt + below(2))) + ENDINGS[script, gender]

    def written(self, kind: str, old: str, value: str) -> str:
        """A stand-in's identity in the spelling of the text that it replaces."""
        if kind in ("phone", "card", "iban"):
            signs, out = list(value), []
            for c in reversed(old):
                out.append(signs.pop() if c.isalnum() and signs else c)
            return "".join(reversed(out))
        if kind in ("email", "ip"):
            return "".join(n.upper() if o.isupper() else n for o, n in zip(old, value)) if kind == "email" else value
        return value.upper() if old.isupper() and len(old) > 1 else value.title()

    def replace(self, text: str, attempts: dict[tuple[str, str], int]) -> tuple[str, int]:
        """The text with stand-ins, and how many there are."""
        out, at, found = [], 0, find_entities(text)
        for start, end, kind, value in found:
            new = self.identity(kind, value, attempts.get((kind, value), 0))
            out += [text[at:start], self.written(kind, text[start:end], new)]
            at = end
        return "".join(out) + text[at:], len(found)


def _luhn(digits: str) -> bool:
    """Whether the last digit checks the ones before it."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _tries(values: DataFrame, key: str) -> DataFrame:
    """Columns ``kind``, ``value`` and ``attempt`` for the values whose first stand-in was taken."""
    @F.arrow_udf("string")
    def draw(kinds: pa.Array, values: pa.Array, attempts: pa.Array) -> pa.Array:
        own = Surrogates(key)
        return pa.array([own.identity(*row) for row in zip(*(c.to_pylist() for c in (kinds, values, attempts)))], pa.string())

    real = values.select("kind", F.col("value").alias("drawn"), F.lit(True).alias("real"))
    tries = values.withColumn("attempt", F.lit(0))
    while True:
        order = Window.partitionBy("kind", "drawn").orderBy("attempt", "value")
        checked = reliable_checkpoint(
            tries.withColumn("drawn", draw("kind", "value", "attempt")).join(real, ["kind", "drawn"], "left")
            .withColumn("taken", F.col("real").isNotNull() | (F.row_number().over(order) > 1))
            .select("kind", "value", (F.col("attempt") + F.col("taken").cast("int")).alias("attempt"), "taken"))
        if checked.where("taken").isEmpty():
            return checked.where("attempt > 0").select("kind", "value", "attempt")
        tries = checked.drop("taken")


def _values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Kind and identity of all personal data, and the hash of the text it stands in."""
    for batch in batches:
        rows = {(h, kind, value) for h, text in zip(batch.column("text_hash").to_pylist(), batch.column("text").to_pylist())
                for _, _, kind, value in find_entities(text or "")}
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*rows) if rows else ((), (), ()), (pa.int64(), pa.string(), pa.string()))], ["text_hash", "kind", "value"])


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with stand-ins for the personal data in ``text``, and their number as ``n_replaced``.

    Whoever has ``key`` can tell which stand-in belongs to a value, so it has to be kept secret.  All rows and other
    columns stay; a column ``n_replaced`` is overwritten.  A null text stays null with 0 replaced.
    """
    found = reliable_checkpoint(docs.select(F.xxhash64("text").alias("text_hash"), "text")
                                .mapInArrow(_values, "text_hash long, kind string, value string"))
    again = _tries(found.select("kind", "value").distinct(), key)
    if again.count() <= MAX_SENT:
        sent = {(r.kind, r.value): r.attempt for r in again.collect()}
        return _replaced(docs, key, sent, F.lit(None).cast("array<struct<kind:string,value:string,attempt:int>>"))
    text_hash, own = unused_name(docs, "text_hash"), unused_name(docs, "attempts")
    by_text = (found.distinct().join(again, ["kind", "value"]).groupBy(F.col("text_hash").alias(text_hash))
               .agg(F.collect_list(F.struct("kind", "value", "attempt")).alias(own)))
    joined = docs.withColumn(text_hash, F.xxhash64("text")).join(by_text, text_hash, "left")
    return _replaced(joined, key, {}, F.col(own)).select(*[c for c in docs.columns if c != "n_replaced"], "n_replaced")


def _replaced(docs: DataFrame, key: str, sent: dict[tuple[str, str], int], attempts: Column) -> DataFrame:
    @F.arrow_udf("struct<text:string,n:int>")
    def replace(texts: pa.Array, attempts: pa.Array) -> pa.Array:
        own, out = Surrogates(key), []
        for text, tried in zip(texts.to_pylist(), attempts.to_pylist()):
            new, n = own.replace(text or "", sent | {(t["kind"], t["value"]): t["attempt"] for t in tried} if tried else sent)
            out.append({"text": None if text is None else new, "n": n})
        return pa.array(out, pa.struct([("text", pa.string()), ("n", pa.int32())]))

    name = unused_name(docs, "replaced")
    return (docs.withColumn(name, replace("text", attempts))
            .withColumns({"text": F.col(name)["text"], "n_replaced": F.col(name)["n"]}).drop(name))
