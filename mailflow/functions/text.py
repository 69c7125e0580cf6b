"""Text folding, blank detection and label clean-up.

Labels arrive in case, accent and white-space variants.  ``fold_text`` maps them to one
form: Unicode compatibility decomposition, combining marks removed, surrounding white
space trimmed, lower-cased.  Spark has no Unicode normalisation function, so whole Arrow
batches go to Python, where each distinct label of a batch is folded once.

``is_blank_text`` looks at whole mail bodies and stays inside Spark: only texts of a few
characters can be blank, and for those a ``translate`` table of the Latin blocks decides.
"""

from __future__ import annotations

import functools
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from mailflow.functions.sqltext import quote_ident, quote_str

# Code point ranges whose compatibility decomposition is applied: Latin-1 Supplement,
# Latin Extended-A and -B, Latin Extended Additional, typographic spaces, ligatures
# (Alphabetic Presentation Forms) and fullwidth ASCII.
FOLD_RANGES = [(0x00A0, 0x0250), (0x1E00, 0x1F00), (0x2000, 0x200B), (0xFB00, 0xFB07), (0xFF01, 0xFF5F)]

# Subtopic and topic phrases that collapse a label to the phrase itself.
INVOICE_COPY_PHRASE = "Duplicado de factura"
UNCONTEMPLATED_PHRASE = "Categoría no contemplada"

BLANK_LABEL = "(blank)"

_WHITESPACE_EDGES = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"
_CONTROL_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F]"
EXTRACT_MAX_CHARS = 32767


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


@functools.lru_cache(maxsize=1)
def _fold_tables() -> tuple[str, str, tuple[tuple[str, str], ...]]:
    src, dst, multi = [], [], []
    for lo, hi in FOLD_RANGES:
        for cp in range(lo, hi):
            ch = chr(cp)
            folded = "".join(c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c))
            if folded == ch:
                continue
            if len(folded) == 1:
                src.append(ch)
                dst.append(folded)
            else:
                multi.append((ch, folded))
    return "".join(src), "".join(dst), tuple(multi)


def strip_accents_sql(arg: str) -> str:
    """SQL text of ``strip_accents`` applied to the SQL expression ``arg``.

    The multi-character expansions (ligatures and the like) are rare, so their
    replacements run only on texts that contain one; other texts take a single
    ``translate`` pass and one mark-removal pass.
    """
    src, dst, multi = _fold_tables()
    expanded = arg
    for ch, rep in multi:
        expanded = f"replace({expanded}, {quote_str(ch)}, {quote_str(rep)})"
    if multi:
        has_multi = quote_str("[" + "".join(ch for ch, _ in multi) + "]")
        expanded = f"CASE WHEN {arg} RLIKE {has_multi} THEN {expanded} ELSE {arg} END"
    out = f"translate({expanded}, {quote_str(src)}, {quote_str(dst)})"
    return f"regexp_replace({out}, {quote_str(chr(92) + 'p{Mn}+')}, '')"


@functools.lru_cache(maxsize=1)
def _vanishing_class() -> str:
    """Regex class of characters that fold to nothing but white space (or to nothing)."""
    src, dst, multi = _fold_tables()
    gone = [a for a, b in zip(src, dst) if not b.strip()] + [a for a, b in multi if not b.strip()]
    return "(?U)[\\s\\p{Mn}\\x1c-\\x1f" + "".join(gone) + "]"


def trim_unicode_sql(arg: str) -> str:
    return f"regexp_replace({arg}, {quote_str(_WHITESPACE_EDGES)}, '')"


def fold_text_sql(arg: str) -> str:
    return f"lower({trim_unicode_sql(strip_accents_sql(arg))})"


def _expr(fn, c) -> Column:
    if isinstance(c, str):
        return F.expr(fn(quote_ident(c)))
    raise TypeError("pass a column name")


def trim_unicode(c) -> Column:
    """Remove surrounding white space of any kind (not only ASCII spaces)."""
    if isinstance(c, str):
        return _expr(trim_unicode_sql, c)
    return F.regexp_replace(c, _WHITESPACE_EDGES, "")


def fold_name(text: str) -> str:
    """One label folded in Python, the same way as ``fold_text`` folds a column."""
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(c for c in decomposed if not unicodedata.combining(c)).strip().lower()


def _fold_labels(labels: pa.Array) -> pa.Array:
    distinct = labels.dictionary_encode()
    folded = pa.array([None if x is None else fold_name(x) for x in distinct.dictionary.to_pylist()], pa.string())
    return folded.take(distinct.indices)


def fold_text(c) -> Column:
    """Accents removed, trimmed, lower-cased; null stays null."""
    return F.arrow_udf(_fold_labels, "string")(_col(c))


def is_blank_text_sql(arg: str) -> str:
    """SQL text of ``is_blank_text``.

    Folding never shortens the characters that survive it, so a text with more than
    three of them cannot fold to ``""`` or ``nan``.  Four ASCII letters or digits in a
    row always survive, and a search for them stops at the first hit, so a long mail
    body is settled after a few characters; only the rare rest is counted, and only
    short texts are folded.
    """
    survivors = f"length(regexp_replace({arg}, {quote_str(_vanishing_class())}, ''))"
    return (f"CASE WHEN {arg} IS NULL THEN true WHEN {arg} RLIKE '[0-9A-Za-z]{{4}}' THEN false "
            f"WHEN {survivors} > 3 THEN false ELSE {fold_text_sql(arg)} IN ('', 'nan') END")


def is_blank_text(c) -> Column:
    """True for null, or a text that folds to ``""`` or ``nan``."""
    return _expr(is_blank_text_sql, c)


def is_blank_automation(c) -> Column:
    """True for a null automation, one made only of white space, or exactly ``(blank)``."""
    col = _col(c)
    return col.isNull() | (trim_unicode(col) == "") | (col == BLANK_LABEL)


def blank_label(c, label: str = BLANK_LABEL) -> Column:
    """The value, or ``label`` when it is null or exactly ``""`` (no trimming)."""
    col = _col(c)
    return F.when(col.isNull() | (col == ""), F.lit(label)).otherwise(col)


def canonical_sublocation(c) -> Column:
    """A subtopic containing the invoice-copy phrase becomes exactly that phrase."""
    col = _col(c)
    return F.when(col.contains(INVOICE_COPY_PHRASE), F.lit(INVOICE_COPY_PHRASE)).otherwise(col)


def canonical_location(c) -> Column:
    """A topic containing the not-contemplated phrase becomes exactly that phrase."""
    col = _col(c)
    return F.when(col.contains(UNCONTEMPLATED_PHRASE), F.lit(UNCONTEMPLATED_PHRASE)).otherwise(col)


def sanitize_text(c, max_len: int | None = EXTRACT_MAX_CHARS) -> Column:
    """Remove C0 control characters other than tab, LF and CR; optionally cut to ``max_len``."""
    out = F.regexp_replace(_col(c), _CONTROL_CHARS, "")
    if max_len is not None:
        out = F.substring(out, 1, max_len)
    return out
