"""Secret scan: a trigram index picks the texts on which each rule's expression is run.

From every rule's regular expression follow trigrams that a match must contain, as a
Boolean query.  An inverted index maps those trigrams to the documents that hold them;
intersecting and uniting its postings by the query leaves few candidates, and only these are
searched with the expression.  A rule without mandatory trigrams searches every text.
All of it is DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailflow.llm.columns import unused_name


@dataclass(frozen=True)
class Rule:
    """An expression, and how many characters a match needs in one of its groups (0: all of it)."""

    kind: str
    pattern: str
    min_chars: int = 1
    group: int = 0


#: The rules every scan has.
BASE_RULES = [
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}", 24),
]

#: Formats that vendors give to their keys.
VENDOR_RULES = [
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"sk_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
]

#: Strings that one part of an expression may stand for before it counts as open.
MAX_STRINGS = 64
#: Documents in one block of the index.
BLOCK_DOCS = 5_000

Clause = list[frozenset[str]]


def trigram_query(pattern: str) -> list[Clause]:
    """Trigrams (in small letters) that every match of the expression contains.

    The result is a conjunction of clauses.  A clause is met by any one of its sets, and a set by
    all of its trigrams.  An expression without mandatory trigrams has no clause.
    """
    strings, clauses = _sequence(_parser.parse(pattern))
    return clauses if strings is None else _clause(strings)


def _clause(strings: set[str]) -> list[Clause]:
    """The clause that a match holds one of the strings; none if one of them is too short to tell."""
    sets = {frozenset(s[i : i + 3].lower() for i in range(len(s) - 2)) for s in strings}
    if not all(sets):
        return []
    return [sorted((s for s in sets if not any(t < s for t in sets)), key=sorted)]


def _sequence(items) -> tuple[set[str] | None, list[Clause]]:
    """All strings that the items match in a row, or None and the clauses that hold for any match."""
    strings, clauses, whole = {""}, [], True
    for item in items:
        own, more = _item(*item)
        if own is not None and len(strings) * len(own) <= MAX_STRINGS:
            strings = {a + b for a in strings for b in own}
        else:
            clauses += _clause(strings) + (more if own is None else _clause(own))
            strings, whole = {""}, False
    return (strings, []) if whole else (None, clauses + _clause(strings))


def _item(kind, value) -> tuple[set[str] | None, list[Clause]]:
    """The same for one item of a parsed expression."""
    if kind is op.LITERAL:
        return {chr(value)}, []
    if kind is op.AT:
        return {""}, []
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(v) for _, v in value}, []
    if kind is op.SUBPATTERN:
        return _sequence(value[3])
    if kind is op.BRANCH:
        parts = [_sequence(part)[0] for part in value[1]]
        return (None if None in parts else set().union(*parts)), []
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT):
        least, most, inner = value
        strings, clauses = _sequence(inner)
        if most == 1:
            return (strings, clauses) if least else (None if strings is None else strings | {""}, [])
        return None, [] if not least else clauses if strings is None else _clause(strings)
    return None, []


def _candidates(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Documents that may match a rule by the trigram index: ``doc_id`` and the kinds of those rules."""
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    grams = sorted({gram for query in queries.values() for clause in query for group in clause for gram in group})
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(gram)), gram) for gram in grams]))
    blocks = max(1, -(-docs.count() // BLOCK_DOCS))
    postings = (docs.select("doc_id", F.lower("text").alias("low"))
                .select("doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"), F.explode(held).alias("gram"))
                .groupBy("block", "gram").agg(F.collect_set("doc_id").alias("docs")))
    index = postings.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("gram", "docs"))).alias("docs"))

    def fold(columns: list[Column], join) -> Column:
        return columns[0] if len(columns) == 1 else join(fold(columns[:-1], join), columns[-1])

    none = F.array().cast(f"array<{docs.schema['doc_id'].dataType.simpleString()}>")
    entries = []
    for kind, query in queries.items():
        clauses = [fold([fold([F.coalesce(F.col("docs")[gram], none) for gram in sorted(group)], F.array_intersect)
                         for group in clause], F.array_union) for clause in query]
        entries.append(F.struct(F.lit(kind).alias("kind"), fold(clauses, F.array_intersect).alias("docs")))
    return (index.select(F.explode(F.array(*entries)).alias("found"))
            .select("found.kind", F.explode("found.docs").alias("doc_id"))
            .groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


def _with_candidates(docs: DataFrame, rules: list[Rule], name: str) -> DataFrame:
    """``docs`` with the kinds of rules that each text has to be searched for, as column ``name``."""
    indexed = [rule for rule in rules if trigram_query(rule.pattern)]
    always = F.array(*[F.lit(rule.kind) for rule in rules if rule not in indexed]).cast("array<string>")
    if not indexed:
        return docs.withColumn(name, always)
    found = _candidates(docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text"), indexed)
    key = f"{name}_id"
    joined = docs.join(found.select(F.col("doc_id").alias(key), F.col("kinds").alias(name)), F.col("doc_id") == F.col(key), "left")
    # Postings name documents by their ids, so a text without an id is searched for everything.
    all_kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    return joined.drop(key).withColumn(name, F.when(F.col("doc_id").isNull(), all_kinds).otherwise(
        F.concat(F.coalesce(F.col(name), F.array().cast("array<string>")), always)))


def _pieces(rule: Rule, kinds: str, text: str = "text") -> Column:
    """The text cut at the rule's matches: what stands before each, the match and its decisive group."""
    cut = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                       F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("hit"),
                       F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("part"))
    return F.when(F.array_contains(kinds, rule.kind) & F.col(text).rlike(rule.pattern), cut)


def _sizes(number: int, rule: Rule):
    return lambda piece, place: F.struct(
        F.lit(number).alias("rule"), place.alias("place"), F.length(piece["gap"]).alias("gap"),
        F.length(piece["hit"]).alias("hit"), (F.length(piece["part"]) >= rule.min_chars).alias("enough"))


def _masked(rule: Rule):
    return lambda piece: F.concat(piece["gap"], F.when(F.length(piece["part"]) >= rule.min_chars, F.lit(f"[{rule.kind}]"))
                                  .otherwise(F.coalesce(piece["hit"], F.lit(""))))


def scan_secrets(docs: DataFrame, extra: list[Rule] = VENDOR_RULES) -> DataFrame:
    """Places of secrets in every text of ``docs`` (columns ``doc_id`` and ``text``).

    One row for each input row: ``doc_id``; ``n_assign``, ``n_access`` and ``n_hex``, the matches of the base rules;
    ``base_sha256``, the digest of their places; ``spans``, the places of all rules as
    ``kind:start:end`` in characters, end exclusive, by start and then by rule, joined by commas.  A null text
    counts as an empty one; repeated rows and null ids give a row each.  Other columns are ignored.
    """
    rules = BASE_RULES + list(extra)
    texts = _with_candidates(docs.select("doc_id", "text"), rules, "kinds")
    sized = [F.transform(_pieces(rule, "kinds"), _sizes(n, rule)) for n, rule in enumerate(rules)]
    none = F.array().cast("array<struct<rule:int,place:int,gap:int,hit:int,enough:boolean>>")
    # The key is drawn before the matches fan out, so that it stands for the input row.
    cuts = (texts.select(F.monotonically_increasing_id().alias("row_key"), "doc_id",
                         F.concat(*[F.coalesce(s, none) for s in sized]).alias("cuts"))
            .select("row_key", "doc_id", F.explode_outer("cuts").alias("cut"))
            .select("row_key", "doc_id", "cut.*").where("rule IS NULL OR hit IS NOT NULL").repartition("row_key"))
    so_far = Window.partitionBy("row_key", "rule").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    spans = cuts.withColumn("end", F.sum(F.col("gap") + F.col("hit")).over(so_far)).withColumn(
        "span", F.when(F.col("enough"), F.struct((F.col("end") - F.col("hit")).alias("start"), "rule", "end")))
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", kinds[s["rule"]], s["start"].cast("string"), s["end"].cast("string"))), ",")
    counts = [F.count(F.when(F.col("enough") & (F.col("rule") == n), 1)).alias(f"n_{rule.kind}")
              for n, rule in enumerate(BASE_RULES)]
    return (spans.groupBy("row_key").agg(F.first("doc_id").alias("doc_id"), *counts,
                                         F.array_sort(F.collect_list("span")).alias("all"))
            .select("doc_id", *[f"n_{rule.kind}" for rule in BASE_RULES],
                    F.sha2(listed(F.filter("all", lambda s: s["rule"] < len(BASE_RULES))).cast("binary"), 256).alias("base_sha256"),
                    listed("all").alias("spans")))


def redact_secrets(docs: DataFrame, extra: list[Rule] = VENDOR_RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in brackets; all rows and columns stay."""
    rules = BASE_RULES + list(extra)
    kinds = unused_name(docs, "kinds")
    out = _with_candidates(docs, rules, kinds)
    # Rules run one after the other, so a later one sees what the earlier ones left.
    for rule in rules:
        clean = F.transform(_pieces(rule, kinds), _masked(rule))
        out = out.withColumn("text", F.coalesce(F.array_join(clean, ""), F.col("text")))
    return out.select(*docs.columns)
