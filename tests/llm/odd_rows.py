"""Small document tables with the rows that break careless code."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, extra: str | None = None):
    """Documents numbered from 0 with the given texts; ``extra`` names a column that is added with a constant."""
    rows = [(i, t, "en", "made-up", None if t is None else len(t)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMA)
    return df if extra is None else df.selectExpr("*", f"'own' AS {extra}")


def odd_documents(spark, text="Some text that stands here twice.", extra: str | None = None):
    """Null id, null text, empty text, white space alone, a repeated row, a very long text and null metadata."""
    rows = [(None, text, None, None, None), (1, None, "en", None, None), (2, "", "en", "a", 0), (3, " \n\t ", None, "a", 4),
            (4, text, "en", "a", 33), (4, text, "en", "a", 33), (5, (text + " ") * 3000, "en", "a", None)]
    df = spark.createDataFrame(rows, SCHEMA)
    return df if extra is None else df.selectExpr("*", f"'own' AS {extra}")
