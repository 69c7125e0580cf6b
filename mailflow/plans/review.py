"""Weekly review sample: which mails a person should check.

The pool is the week's validated-log mails that were not validated and carry every
required field.  Mails are stratified by (automation, segment); every stratum gets a
weight from the rules table and a share of the budget by weighted largest remainder,
spread over the UTC days of the week in proportion to volume, and drawn in a seeded MD5
order, so a draw depends only on the data.  A fixed quota of classifier mails labelled
"no action" is drawn first, and small strata are taken whole.

Every step works on tables whose size is the size of the report (strata x days x weeks)
except the pool itself, which is only filtered, joined and ranked with a bounded
per-task limit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailflow.functions.calendar import utc_day
from mailflow.functions.json import missing_contact
from mailflow.functions.seeds import stable_seed
from mailflow.functions.text import BLANK_LABEL, blank_label, fold_name, fold_text, is_blank_text
from mailflow.operators.allocation import allocate_quota, take_ranked
from mailflow.operators.dedup import first_per_key, oldest
from mailflow.plans.common import CLASSIFIER_TYPE, is_validated, with_week
from mailflow.plans.validation import REPORT_COLUMNS, first_validations, validation_report
from mailflow.session import reliable_checkpoint
from mailflow.sources.rules import ReviewRules

NO_ACTION = "Accion no requerida"
FIXED_SEGMENT = "fixed"
BASE_SEED = 42
SAMPLE_SIZE = 150
MIN_FULL_STRATUM = 5
MISSING_FILL = "-"
STRATUM = ["week", "automatismo_label", "segmento_label"]


def _required_blank(columns: list[str], names: tuple[str, ...]) -> Column:
    """True when any required field is blank; a required field with no column blanks every row."""
    by_name = {c.replace("_", "").lower(): c for c in columns}
    blank = F.lit(False)
    for name in names:
        col = by_name.get(name.replace("_", "").replace(" ", "").lower())
        blank = blank | (is_blank_text(col) if col else F.lit(True))
    return blank


POOL_COLUMNS = ["week", "id_correo", "event_ts", "automatismo_label", "segmento_label", "day"]


def pool_rows(report: DataFrame, rules: ReviewRules) -> DataFrame:
    """Keys of the validation-report rows eligible for review, with stratum labels and UTC day.

    Only keys travel through counting, allocation and ranking; the report's wide text is
    joined back for the drawn rows alone.
    """
    rows = report.filter(~is_validated() & F.col("id_correo").isNotNull())
    rows = rows.filter(~_required_blank(report.columns, rules.required))
    return rows.select("week", "id_correo", "event_ts", blank_label("automatismo").alias("automatismo_label"),
                       blank_label("segmento").alias("segmento_label"), utc_day("event_ts").alias("day"))


def review_pool(pool: DataFrame) -> DataFrame:
    return pool.select("week", "id_correo", "automatismo_label", "segmento_label", "event_ts")


def strata(pool: DataFrame, rules: ReviewRules) -> DataFrame:
    """One row per weekly stratum: population and weight.

    The weight is max(0, default x automation x segment x pair), with factors looked up by folded label
    (missing = 1).
    """
    table = pool.groupBy(*STRATUM).agg(F.count(F.lit(1)).alias("population"))
    if rules.factors is None:
        return table.withColumn("weight", F.lit(max(0.0, float(rules.default))))
    table = table.withColumns({"_automatismo": fold_text("automatismo_label"), "_segmento": fold_text("segmento_label")})
    table = table.withColumn("_pair", F.concat("_automatismo", F.lit("||"), "_segmento"))
    scopes = ("automatismo", "segmento", "pair")
    for scope in scopes:
        factor = rules.factors.filter(F.col("scope") == scope).select(F.col("name").alias(f"_{scope}"), F.col("value").alias(f"_f_{scope}"))
        table = table.join(factor, f"_{scope}", "left")
    weight = reduce(lambda w, scope: w * F.coalesce(f"_f_{scope}", F.lit(1.0)), scopes, F.lit(float(rules.default)))
    return table.select(*STRATUM, "population", F.greatest(F.lit(0.0), weight).alias("weight"))


def review_drift(stratum_table: DataFrame) -> DataFrame:
    """How the weekly strata of ``strata`` change against the week before, to review the sampling weights.

    One row per week and stratum that has mails in that week or the one before: its mails and share of
    the pool in both, the change of its share, and its weight.  A week without mails has no rows; where the
    week before has none, its shares and the change are null.
    """
    # Every stratum counts in its own week and as the one before in the next.
    both = stratum_table.select("*", F.explode(F.array(F.lit(0), F.lit(7))).alias("_later"))
    mails = lambda later: F.sum(F.when(F.col("_later") == later, F.col("population")).otherwise(0))
    rows = (both.withColumn("week", F.date_add("week", F.col("_later"))).groupBy(*STRATUM)
            .agg(mails(0).alias("population"), mails(7).alias("previous_population"), F.max("weight").alias("weight")))
    total = lambda name: F.sum(name).over(Window.partitionBy("week"))
    rows = rows.withColumns({"_now": total("population"), "_before": total("previous_population")}).filter(F.col("_now") > 0)
    share = F.col("population") / F.col("_now")
    previous = F.when(F.col("_before") > 0, F.col("previous_population") / F.nullif(F.col("_before"), F.lit(0)))
    return rows.select(*STRATUM, "population", "previous_population", share.alias("share"), previous.alias("previous_share"),
                       (share - previous).alias("share_change"), "weight")


def small_strata_selection(stratum_table: DataFrame, max_n: int = MIN_FULL_STRATUM,
                           target: Column | int = SAMPLE_SIZE) -> DataFrame:
    """Strata of at most ``max_n`` rows, all selected when their weekly total fits ``target``."""
    small = stratum_table.filter(F.col("population") <= max_n)
    total = small.groupBy("week").agg(F.sum("population").alias("_small"))
    target_col = target if isinstance(target, Column) else F.lit(target)
    return small.join(total, "week").withColumn("selected", F.col("_small") <= target_col).drop("_small")


def quota_allocation(stratum_table: DataFrame, budget: Column | int = SAMPLE_SIZE) -> DataFrame:
    """Quota ``k`` per stratum by weighted largest remainder over the week's budget."""
    budget_col = budget if isinstance(budget, Column) else F.lit(budget)
    return allocate_quota(stratum_table, ["week"], ["automatismo_label", "segmento_label"], "population",
                          F.col("weight"), budget_col)


def seeds(cells: DataFrame, base_seed: int = BASE_SEED) -> DataFrame:
    """Add stratum and day seeds to rows keyed by (week, automation label, segment label, day)."""
    week_txt = F.date_format("week", "yyyy-MM-dd")
    stratum_seed = stable_seed(F.lit(str(base_seed)), week_txt, "automatismo_label", "segmento_label")
    out = cells.withColumn("stratum_seed", stratum_seed)
    day_seed = stable_seed("stratum_seed", week_txt, "automatismo_label", "segmento_label",
                           F.date_format("day", "yyyy-MM-dd"))
    return out.withColumn("day_seed", day_seed)


def stratum_seeds(pool: DataFrame, base_seed: int = BASE_SEED) -> DataFrame:
    cells = pool.select(*STRATUM, "day").distinct()
    return seeds(cells, base_seed).select(*STRATUM, "day", "stratum_seed", "day_seed")


def daily_quota_allocation(pool: DataFrame, stratum_quota: DataFrame) -> DataFrame:
    """Spread each stratum's ``k`` over the UTC days of its rows, in proportion to volume."""
    days = pool.groupBy(*STRATUM, "day").agg(F.count(F.lit(1)).alias("population"))
    quotas = stratum_quota.select(*STRATUM, F.col("k").alias("_stratum_k"))
    cells = days.join(quotas, STRATUM)
    return allocate_quota(cells, STRATUM, ["day"], "population", None, F.col("_stratum_k")) \
        .select(*STRATUM, "day", "population", "k")


def sample_exact_per_day(pool: DataFrame, daily: DataFrame, base_seed: int = BASE_SEED) -> DataFrame:
    """Exactly ``k`` pool rows per (stratum, day), ranked by MD5 of ``day_seed|id_correo``.

    ``daily`` is read twice, so it should be a stored table.
    """
    quotas = daily.filter(F.col("k") > 0).select(*STRATUM, "day", "k")
    return take_ranked(seeds(pool, base_seed), [*STRATUM, "day"], "day_seed", "id_correo", quotas) \
        .drop("stratum_seed", "day_seed")


# Fixed quota of no-action classifier mails -----------------------------------------------

CANDIDATE_TEXT = ["location", "sublocation", "subject", "question", "mail_to_agent"]


def _labelled_rows(classifier: DataFrame, label: str) -> DataFrame:
    """Classification rows labelled ``label`` on topic or subtopic (folded)."""
    folded = fold_name(label)
    rows = classifier.filter((F.col("log_type") == CLASSIFIER_TYPE) & F.col("id_lotus").isNotNull()) \
        .select("id_lotus", "event_ts", *CANDIDATE_TEXT)
    return rows.filter((fold_text("location") == folded) | (fold_text("sublocation") == folded))


def _labelled_candidates(classifier: DataFrame, rules: ReviewRules, label: str) -> DataFrame:
    """The rows labelled ``label`` that carry every required field."""
    rows = _labelled_rows(classifier, label)
    return rows.filter(~_required_blank(rows.columns, rules.required))


def fixed_candidate_rows(classifier: DataFrame, validations: DataFrame, rules: ReviewRules,
                         label: str = NO_ACTION) -> DataFrame:
    """Classifier rows labelled ``label`` (topic or subtopic, folded), backfilled from validations."""
    rows = with_week(_labelled_candidates(classifier, rules, label))
    v = first_validations(validations).filter(F.col("id_correo").isNotNull()) \
        .select("week", F.col("id_correo").alias("id_lotus"), "documento", "segmento", "matricula_asesor")
    joined = rows.select("week", "id_lotus", "event_ts").join(v, ["week", "id_lotus"], "left")
    segment = F.when(F.col("segmento").isNull() | (F.col("segmento") == ""), F.lit(MISSING_FILL)) \
        .otherwise(F.col("segmento"))
    return joined.select("week", "id_lotus", "event_ts", "documento", segment.alias("segmento"),
                         "matricula_asesor")


def fixed_quota_candidates(candidate_rows: DataFrame) -> DataFrame:
    return candidate_rows.select("week", "id_lotus", "event_ts", "documento", "segmento", "matricula_asesor")


def fixed_quota_sample(candidate_rows: DataFrame, pool: DataFrame, rules: ReviewRules, label: str = NO_ACTION,
                       sample_size: int = SAMPLE_SIZE, base_seed: int = BASE_SEED) -> DataFrame:
    """Draw min(fixed quota, sample size) candidates per week with a review pool, spread over days."""
    quota = min(rules.fixed_quota, sample_size)
    keys = ["event_ts", "documento", "segmento", "matricula_asesor"]
    firsts = first_per_key(candidate_rows.select("week", "id_lotus", *keys), ["week", "id_lotus"],
                           [oldest("event_ts")], keys)
    firsts = firsts.join(pool.select("week").distinct(), "week", "left_semi") \
        .withColumn("day", utc_day("event_ts")) \
        .withColumn("automatismo_label", F.lit(label)).withColumn("segmento_label", F.lit(FIXED_SEGMENT))
    days = firsts.groupBy(*STRATUM, "day").agg(F.count(F.lit(1)).alias("population"))
    daily = allocate_quota(days, STRATUM, ["day"], "population", None, F.lit(quota))
    quotas = reliable_checkpoint(daily.filter(F.col("k") > 0).select(*STRATUM, "day", "k"))
    drawn = take_ranked(seeds(firsts, base_seed), [*STRATUM, "day"], "day_seed", "id_lotus", quotas)
    return drawn.select("week", "id_lotus", "day", "segmento", "documento", "matricula_asesor", "event_ts")


def _fixed_as_report_rows(drawn: DataFrame, classifier: DataFrame, rules: ReviewRules, label: str) -> DataFrame:
    """Drawn fixed-quota mails in the validation report layout, text joined back for drawn rows only."""
    text = with_week(_labelled_candidates(classifier, rules, label)).join(
        drawn.select("week", "id_lotus", "event_ts"), ["week", "id_lotus", "event_ts"], "left_semi")
    text = text.groupBy("week", "id_lotus", "event_ts").agg(
        F.min(F.struct(*CANDIDATE_TEXT)).alias("_t"))
    rows = drawn.join(text, ["week", "id_lotus", "event_ts"], "left")
    laid_out = rows.select(
        "week", F.col("id_lotus").alias("id_correo"), "event_ts", F.lit(None).cast("string").alias("validado"),
        F.lit(label).alias("automatismo"), "segmento", "documento", "matricula_asesor", "id_lotus",
        F.col("event_ts").alias("ia_timestamp"), *[F.col(f"_t.{c}").alias(c) for c in CANDIDATE_TEXT],
        F.lit(label).alias("automatismo_label"), F.lit(FIXED_SEGMENT).alias("segmento_label"), "day",
        F.lit("fixed").alias("source"))
    return laid_out.withColumn("faltan_datos", missing_contact("automatismo", "mail_to_agent"))


def review_sample_parts(report: DataFrame, classifier: DataFrame, validations: DataFrame, rules: ReviewRules,
                        sample_size: int = SAMPLE_SIZE, min_full_stratum: int = MIN_FULL_STRATUM,
                        strict_budget: bool = False, label: str = NO_ACTION, base_seed: int = BASE_SEED):
    """The review sample and its per-stratum summary inputs.

    Returns ``(sample, stratum_table, fixed_population)``: the drawn rows in the report
    layout plus ``automatismo_label, segmento_label, day, source``; the strata after the
    fixed draw with population, weight, selected flag and quota; and per week the number
    of distinct mails with the fixed quota's label, whether or not they carry the required fields.  All three are small (bounded by the sample size
    and the strata per week) and are stored once, so the summary and the workbook reuse
    them.  ``report`` may be reduced to the pool's columns; the wide rows of the drawn
    mails are computed again for those mails only.
    """
    pool = reliable_checkpoint(pool_rows(report, rules))
    cands = reliable_checkpoint(fixed_candidate_rows(classifier, validations, rules, label))
    fixed = reliable_checkpoint(fixed_quota_sample(cands, pool, rules, label, sample_size, base_seed))
    rest = pool.join(fixed.select("week", F.col("id_lotus").alias("id_correo")), ["week", "id_correo"],
                     "left_anti")
    table = reliable_checkpoint(strata(rest, rules))
    fixed_n = fixed.groupBy("week").agg(F.count(F.lit(1)).alias("_fixed"))
    weekly = reliable_checkpoint(
        table.groupBy("week").agg(F.sum("population").alias("_pool")).join(fixed_n, "week", "left")
        .select("week", F.coalesce("_fixed", F.lit(0)).alias("_fixed"),
                F.least(F.lit(sample_size), F.col("_pool") + F.coalesce("_fixed", F.lit(0))).alias("_target")))
    small_target = F.col("_target") - (F.col("_fixed") if strict_budget else F.lit(0))
    small = small_strata_selection(table.join(weekly, "week"), min_full_stratum, small_target) \
        .filter("selected").select(*STRATUM, F.lit(True).alias("selected"))
    table = reliable_checkpoint(
        table.join(small, STRATUM, "left").withColumn("selected", F.coalesce("selected", F.lit(False))))
    taken_whole = table.filter("selected").groupBy("week").agg(F.sum("population").alias("_small"))
    budget = weekly.join(taken_whole, "week", "left").select(
        "week", (F.col("_target") - F.col("_fixed") - F.coalesce("_small", F.lit(0))).alias("_budget"))
    others = table.filter(~F.col("selected")).join(budget, "week")
    alloc = reliable_checkpoint(allocate_quota(others, ["week"], ["automatismo_label", "segmento_label"],
                                               "population", F.col("weight"), F.col("_budget")).drop("_budget"))
    table = table.filter("selected").withColumn("k", F.col("population")).unionByName(alloc)

    daily = reliable_checkpoint(daily_quota_allocation(rest, alloc))
    drawn = sample_exact_per_day(rest, daily, base_seed).withColumn("source", F.lit("sampled"))
    whole = rest.join(table.filter("selected").select(*STRATUM), STRATUM, "left_semi").withColumn("source", F.lit("small"))
    picked = drawn.select(*POOL_COLUMNS, "source").unionByName(whole.select(*POOL_COLUMNS, "source"))
    columns = [*REPORT_COLUMNS, "automatismo_label", "segmento_label", "day", "source"]
    picked = reliable_checkpoint(picked)
    picked_rows = validation_report(validations, classifier, picked).join(picked.drop("event_ts"),
                                                                          ["week", "id_correo"])
    sample = (_fixed_as_report_rows(fixed, classifier, rules, label).select(*columns)
              .unionByName(picked_rows.select(*columns)))
    fixed_population = with_week(_labelled_rows(classifier, label).select("id_lotus", "event_ts")).join(
        pool.select("week").distinct(), "week", "left_semi").groupBy("week").agg(F.count_distinct("id_lotus").alias("population"))
    return reliable_checkpoint(sample), reliable_checkpoint(table), reliable_checkpoint(fixed_population)


def review_sample(sample: DataFrame) -> DataFrame:
    """Drawn rows for the review workbook: string fields that are null shown as ``-``."""
    out = []
    for name, dtype in sample.dtypes:
        col = F.col(name)
        out.append(F.coalesce(col, F.lit(MISSING_FILL)).alias(name) if dtype == "string" else col)
    return sample.select(*out)


def review_sample_summary(sample: DataFrame, stratum_table: DataFrame, fixed_population: DataFrame,
                          rules: ReviewRules, label: str = NO_ACTION) -> DataFrame:
    """Per stratum: population, weight and drawn rows; the fixed quota first and the total last."""
    drawn = sample.groupBy("week", "automatismo_label", "segmento_label").agg(F.count(F.lit(1)).alias("sample"))
    regular = stratum_table.select(*STRATUM, "population", "weight").join(drawn, STRATUM, "left") \
        .select(*STRATUM, "population", "weight", F.coalesce("sample", F.lit(0)).alias("sample"),
                F.lit(1).alias("_part"))
    fixed = fixed_population.join(drawn.filter(F.col("segmento_label") == FIXED_SEGMENT).drop(
        "automatismo_label", "segmento_label"), "week", "left").select(
        "week", F.lit(label).alias("automatismo_label"), F.lit(FIXED_SEGMENT).alias("segmento_label"),
        "population", F.lit(float(rules.fixed_weight)).alias("weight"), F.coalesce("sample", F.lit(0)).alias("sample"),
        F.lit(0).alias("_part"))
    parts = fixed.unionByName(regular)
    total = parts.groupBy("week").agg(F.sum("population").alias("population"), F.sum("sample").alias("sample")) \
        .select("week", F.lit("Total").alias("automatismo_label"), F.lit("").alias("segmento_label"),
                "population", F.lit(None).cast("double").alias("weight"), "sample", F.lit(2).alias("_part"))
    out = parts.unionByName(total)
    return out.select("week", "_part", *STRATUM[1:], F.col("population").cast("bigint").alias("population"),
                      "weight", F.col("sample").cast("bigint").alias("sample")) \
        .withColumnRenamed("_part", "section")


__all__ = [
    "BLANK_LABEL", "daily_quota_allocation", "fixed_candidate_rows", "fixed_quota_candidates", "fixed_quota_sample",
    "pool_rows", "quota_allocation", "review_pool", "review_sample", "review_sample_parts", "review_sample_summary",
    "sample_exact_per_day", "small_strata_selection", "stratum_seeds", "strata",
]
