"""The weekly statistics workbook as one tidy table.

The workbook gathers the KPI tables and the tables of the other weekly reports under new
sheet names: every cell becomes a row ``(week, sheet, row_label, col_label, value)``.
Rule tables that belong to no week (weights, KPI topics) carry a null week.  Written
partitioned by sheet and week, a rerun replaces same-named sheets of the weeks it
computed and keeps the rest.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATS_COLUMNS = ["week", "sheet", "row_label", "col_label", "value"]


def _cells(df: DataFrame, sheet: str, row: Column, values: Mapping[str, Column] | None = None,
           col: Column | None = None, value: Column | None = None) -> DataFrame:
    """Long cells of one sheet: either one column label per entry of ``values``, or (``col``, ``value``)."""
    if values is not None:
        entries = F.array(*[F.struct(F.lit(k).alias("c"), v.cast("double").alias("v")) for k, v in values.items()])
        exploded = df.select("week", row.alias("row_label"), F.explode(entries).alias("_e"))
        return exploded.select("week", F.lit(sheet).alias("sheet"), "row_label", F.col("_e.c").alias("col_label"),
                               F.col("_e.v").alias("value"))
    return df.select("week", F.lit(sheet).alias("sheet"), row.alias("row_label"), col.alias("col_label"),
                     value.cast("double").alias("value"))


def stats_report(headline: DataFrame, funnel: DataFrame, summary: DataFrame, status_counts: DataFrame,
                 ticket_pivot: DataFrame, validation_pivot: DataFrame, execution_pivot: DataFrame,
                 review_summary: DataFrame, weights: DataFrame, kpi_topics: DataFrame,
                 counts: Mapping[str, tuple[DataFrame, str, str | None]]) -> DataFrame:
    """All sheets; ``counts`` has further tables of ``n`` by sheet, with the columns of their row and column labels."""
    sep = " | "
    sheets = [
        _cells(headline, "Estadisticas", F.col("level"),
               {c: F.col(c) for c in ("all_mails", "headline_mails", "headline_tickets", "headline_rate",
                                      "not_found")}),
        _cells(funnel, "KPI_Tematicas", F.concat_ws(sep, "kpi_topic", "level"),
               {c: F.col(c) for c in ("mails", "mail_share", "tickets", "ticket_rate")}),
        _cells(summary, "Resumen_General", F.lit("validaciones"),
               {"total": F.col("total"), "not_validated": F.col("not_validated")}),
        _cells(status_counts, "Validaciones_x_Validado", F.col("validado_label"), {"n": F.col("n")}),
        _cells(ticket_pivot, "Pivot_Fichas", F.col("row_label"), col=F.col("col_label"), value=F.col("n")),
        _cells(validation_pivot, "Pivot_Validados", F.col("automatismo"),
               col=F.concat_ws(sep, "validado_label", "segmento_label"), value=F.col("n")),
        _cells(execution_pivot, "Pivot_Ejecuciones", F.col("row_label"),
               col=F.concat_ws(sep, "encontrados", "seg"), value=F.col("n")),
        _cells(review_summary, "Revision_Resumen", F.concat_ws(sep, "automatismo_label", "segmento_label"),
               {"population": F.col("population"), "weight": F.col("weight"), "sample": F.col("sample")}),
        _cells(weights.withColumn("week", F.lit(None).cast("date")), "Revision_Pesos",
               F.concat_ws(":", "scope", F.coalesce("name", F.lit(""))), {"value": F.col("value")}),
        _cells(kpi_topics.withColumn("week", F.lit(None).cast("date")), "Maestro", F.col("kpi_topic"),
               col=F.concat_ws(sep, "match_on", "mail_label", "ticket_label"),
               value=F.col("headline").cast("int")),
    ]
    sheets += [_cells(df, sheet, F.col(row), col=F.col(col) if col else F.lit("n"), value=F.col("n"))
               for sheet, (df, row, col) in counts.items()]
    out = sheets[0]
    for sheet in sheets[1:]:
        out = out.unionByName(sheet)
    return out.select(*STATS_COLUMNS)
