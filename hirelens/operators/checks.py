"""Data-quality checks. Each returns the violating rows; an empty result passes.

The generic checks take the column to test, so they work on any table; the business
checks encode the vacancy and funnel rules.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from hirelens.functions import filled_exact, month_start
from hirelens.functions.columns import sorted_small

_TOTAL = DecimalType(20, 2)

# Business rules of the vacancy table, in priority order: label and predicate.
VIOLATION_LABELS = (
    "Filled without close date",
    "Filled without fee",
    "Closed before opened",
    "Close date without Filled status",
    "Negative fee",
)


def duplicate_keys(df: DataFrame, keys: Sequence[str] = ("vacancy_id",)) -> DataFrame:
    """Each key value found in more than one row, with ``occurrences``; null is a value."""
    keys = list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def orphan_rows(child: DataFrame, parent: DataFrame, key: str = "recruiter_id", show: Sequence[str] = ("vacancy_id",)) -> DataFrame:
    """Child rows whose key matches no parent row, null keys included."""
    return child.join(parent.select(key), key, "left_anti").select(*show, key)


def business_rule_violations(v: DataFrame) -> DataFrame:
    """Each vacancy row breaking a rule, labelled with the first rule it breaks."""
    filled = filled_exact()
    fee = F.col("monthly_fee_usd")
    label = (
        F.when(filled & F.col("filled_date").isNull(), F.lit(VIOLATION_LABELS[0]))
        .when(filled & fee.isNull(), F.lit(VIOLATION_LABELS[1]))
        .when(F.col("filled_date") < F.col("opened_date"), F.lit(VIOLATION_LABELS[2]))
        .when(
            (F.col("status") != F.lit("Filled")) & F.col("filled_date").isNotNull(),
            F.lit(VIOLATION_LABELS[3]),
        )
        .when(fee < 0, F.lit(VIOLATION_LABELS[4]))
    )
    return v.select("vacancy_id", label.alias("violation")).where(F.col("violation").isNotNull())


def _two_totals(first: DataFrame, second: DataFrame, names: tuple[str, str]) -> DataFrame:
    """Place two one-row totals side by side without a cross join."""
    tagged = first.select(F.lit(0).alias("_k"), F.col("_total")).unionByName(
        second.select(F.lit(1).alias("_k"), F.col("_total"))
    )
    return tagged.agg(
        F.max(F.when(F.col("_k") == 0, F.col("_total"))).cast(_TOTAL).alias(names[0]),
        F.max(F.when(F.col("_k") == 1, F.col("_total"))).cast(_TOTAL).alias(names[1]),
    )


def reconcile_revenue(v: DataFrame) -> DataFrame:
    """Filled fees totalled through fill-month groups and through recruiter groups.

    One pass aggregates the fees per (month, recruiter) cell; a grouping-sets aggregate
    over those cells gives the per-month and the per-recruiter sums together, and each
    set is then added up. ``reconciled`` says whether the two totals agree; all three
    columns are null when no Filled row has a fee.
    """
    cells = (
        v.where(filled_exact())
        .groupBy(month_start("filled_date").alias("month"), "recruiter_id")
        .agg(F.sum("monthly_fee_usd").alias("_fees"))
    )
    # grouping_id 1: grouped by month; 2: grouped by recruiter.
    groups = cells.groupingSets([["month"], ["recruiter_id"]], "month", "recruiter_id").agg(
        F.grouping_id().alias("_set"), F.sum("_fees").alias("_fees")
    )
    totals = groups.agg(
        F.sum(F.when(F.col("_set") == 1, F.col("_fees"))).cast(_TOTAL).alias("total_by_month"),
        F.sum(F.when(F.col("_set") == 2, F.col("_fees"))).cast(_TOTAL).alias("total_by_recruiter"),
    )
    return totals.withColumn("reconciled", F.col("total_by_month") == F.col("total_by_recruiter"))


def _day_range(start: str | dt.date, end: str | dt.date) -> tuple[dt.date, dt.date]:
    s = dt.date.fromisoformat(start) if isinstance(start, str) else start
    e = dt.date.fromisoformat(end) if isinstance(end, str) else end
    if s > e:
        raise ValueError(f"empty day range: {s} is after {e}")
    return s, e


def missing_days(df: DataFrame, date_col: str, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Each day of the inclusive range with no row at all, ascending, as ``missing_day``.

    The days present are reduced to distinct dates (at most one row per day of the
    range) before the anti-join against the generated calendar.
    """
    s, e = _day_range(start, end)
    spark = df.sparkSession
    calendar = spark.range((e - s).days + 1).select(F.date_add(F.lit(s), F.col("id").cast("int")).alias("missing_day"))
    present = (
        df.where(F.col(date_col).between(F.lit(s), F.lit(e)))
        .select(F.col(date_col).alias("missing_day"))
        .distinct()
    )
    return sorted_small(calendar.join(present, "missing_day", "left_anti"), "missing_day")


def missing_days_per_group(
    df: DataFrame, group_col: str, date_col: str, start: str | dt.date, end: str | dt.date
) -> DataFrame:
    """For each distinct group value, each day of the range on which it has no row.

    Per group only the set of days present is gathered, which the calendar range bounds,
    and the missing days are the range minus that set. No group-by-calendar cross product
    is built.
    """
    s, e = _day_range(start, end)
    in_range = F.when(F.col(date_col).between(F.lit(s), F.lit(e)), F.col(date_col))
    present = df.groupBy(group_col).agg(F.collect_set(in_range).alias("_days"))
    calendar = F.sequence(F.lit(s), F.lit(e))
    return present.select(group_col, F.explode(F.array_except(calendar, F.col("_days"))).alias("missing_day"))


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-null values of ``col`` occurring in more than one row, with ``occurrences``."""
    return duplicate_keys(df.where(F.col(col).isNotNull()).select(col), [col])


def check_not_null(df: DataFrame, col: str, show: Sequence[str] | None = None) -> DataFrame:
    """Rows where ``col`` is null (an empty string is not null)."""
    out = df.where(F.col(col).isNull())
    return out.select(*show) if show else out


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str, show: Sequence[str] = ()) -> DataFrame:
    """Child rows whose non-null ``col`` equals no ``field`` of the parent."""
    keys = parent.select(F.col(field).alias(col))
    return child.where(F.col(col).isNotNull()).join(keys, col, "left_anti").select(*show, col)


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-null values of ``col`` outside ``values``, with ``n_records``."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def filled_before_opened() -> Column:
    """A staged vacancy filled strictly before it was opened (the same day passes)."""
    return F.col("filled_date") < F.col("opened_date")


def filled_without_fee() -> Column:
    """A filled staged vacancy with no fee."""
    return F.col("is_filled") & F.col("monthly_fee_usd").isNull()


def qualified_above_leads() -> Column:
    """A funnel row with more qualified leads than leads."""
    return F.col("qualified_leads") > F.col("leads")


def revenue_on_unfilled() -> Column:
    """An unfilled fact carrying a non-zero annual contract value."""
    acv = F.col("annual_contract_value_usd")
    return ~F.col("is_filled") & acv.isNotNull() & (acv != 0)


def check_filled_after_opened(stg_v: DataFrame) -> DataFrame:
    """Staged vacancies filled strictly before they were opened (same day passes)."""
    return stg_v.where(filled_before_opened()).select("vacancy_id", "opened_date", "filled_date")


def check_filled_has_fee(stg_v: DataFrame) -> DataFrame:
    """Filled staged vacancies with no fee."""
    return stg_v.where(filled_without_fee()).select("vacancy_id", "vacancy_status", "monthly_fee_usd")


def check_qualified_within_leads(stg_m: DataFrame) -> DataFrame:
    """Funnel rows with more qualified leads than leads."""
    return stg_m.where(qualified_above_leads()).select("spend_date", "marketing_channel", "leads", "qualified_leads")


def check_revenue_only_on_filled(fct: DataFrame) -> DataFrame:
    """Unfilled facts carrying a non-zero annual contract value."""
    return fct.where(revenue_on_unfilled()).select("vacancy_id", "vacancy_status", "is_filled", "annual_contract_value_usd")


def check_marts_reconcile(fct: DataFrame, scorecard: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Annual revenue of the fact mart against the scorecard mart; a row only when they differ.

    Reports when the absolute difference exceeds ``tolerance``; a null total passes.
    Vacancies without a recruiter id count only in the fact total.
    """
    fact = fct.agg(F.sum("annual_contract_value_usd").alias("_total"))
    card = scorecard.agg(F.sum("revenue_generated_usd").alias("_total"))
    totals = _two_totals(fact, card, ("revenue_from_fact", "revenue_from_scorecard"))
    diff = F.abs(F.col("revenue_from_fact") - F.col("revenue_from_scorecard")).cast(_TOTAL)
    return totals.withColumn("difference", diff).where(F.col("difference") > F.lit(str(tolerance)).cast("decimal(30,10)"))


# The model test suite: per model, the generic column tests and the business checks.
# Each entry is (model, check name, kind, argument); the check name is the name
# reported in the results.
MODEL_TESTS: tuple[tuple[str, str, str, object], ...] = (
    ("stg_vacancies", "unique(vacancy_id)", "unique", "vacancy_id"),
    ("stg_vacancies", "not_null(vacancy_id)", "not_null", "vacancy_id"),
    ("stg_vacancies", "not_null(is_filled)", "not_null", "is_filled"),
    ("stg_vacancies", "not_null(opened_date)", "not_null", "opened_date"),
    ("stg_vacancies", "relationships(recruiter_id)", "relationships", ("recruiter_id", "stg_recruiters", "recruiter_id")),
    ("stg_vacancies", "accepted_values(vacancy_status)", "accepted_values", ("vacancy_status", ("filled", "open", "cancelled"))),
    ("stg_vacancies", "check_filled_after_opened", "rows", "check_filled_after_opened"),
    ("stg_vacancies", "check_filled_has_fee", "rows", "check_filled_has_fee"),
    ("stg_recruiters", "unique(recruiter_id)", "unique", "recruiter_id"),
    ("stg_recruiters", "not_null(recruiter_id)", "not_null", "recruiter_id"),
    ("stg_recruiters", "not_null(recruiter_name)", "not_null", "recruiter_name"),
    ("stg_marketing_leads", "not_null(spend_date)", "not_null", "spend_date"),
    ("stg_marketing_leads", "not_null(marketing_channel)", "not_null", "marketing_channel"),
    ("stg_marketing_leads", "check_qualified_within_leads", "rows", "check_qualified_within_leads"),
    ("int_vacancies_enriched", "unique(vacancy_id)", "unique", "vacancy_id"),
    ("int_vacancies_enriched", "not_null(vacancy_id)", "not_null", "vacancy_id"),
    ("int_vacancies_enriched", "not_null(annual_contract_value_usd)", "not_null", "annual_contract_value_usd"),
    (
        "int_vacancies_enriched",
        "accepted_values(fill_speed_band)",
        "accepted_values",
        ("fill_speed_band", ("not filled", "fast (0-14d)", "standard (15-30d)", "slow (31d+)")),
    ),
    ("fct_vacancies", "unique(vacancy_id)", "unique", "vacancy_id"),
    ("fct_vacancies", "not_null(vacancy_id)", "not_null", "vacancy_id"),
    ("fct_vacancies", "not_null(annual_contract_value_usd)", "not_null", "annual_contract_value_usd"),
    ("fct_vacancies", "not_null(client_name)", "not_null", "client_name"),
    ("fct_vacancies", "check_revenue_only_on_filled", "rows", "check_revenue_only_on_filled"),
    ("fct_vacancies", "check_marts_reconcile", "marts_reconcile", None),
    ("dim_recruiter_performance", "unique(recruiter_id)", "unique", "recruiter_id"),
    ("dim_recruiter_performance", "not_null(recruiter_id)", "not_null", "recruiter_id"),
    ("dim_recruiter_performance", "not_null(vacancies_assigned)", "not_null", "vacancies_assigned"),
    ("fct_marketing_performance", "not_null(marketing_channel)", "not_null", "marketing_channel"),
    ("fct_marketing_performance", "not_null(spend_month)", "not_null", "spend_month"),
)

# Row predicates of the business checks that test one model row at a time.
_ROW_CHECKS = {
    "check_filled_after_opened": filled_before_opened,
    "check_filled_has_fee": filled_without_fee,
    "check_qualified_within_leads": qualified_above_leads,
    "check_revenue_only_on_filled": revenue_on_unfilled,
}


def _failure_count(violations: DataFrame, model: str, check: str) -> DataFrame:
    return violations.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(model).alias("model"), F.lit(check).alias("check"), "failures"
    )


def _failures_in_one_pass(df: DataFrame, tests: Sequence[tuple[str, str, object]]) -> DataFrame | None:
    """One row with the failures of a model's row, value and uniqueness tests, in a column for each.

    The rows are grouped by the column that must be unique. Each group also carries how many of
    its rows fail the row tests, and its values outside an accepted list; these get a row each in
    the second step, where they are counted once. So the model is computed once.
    """
    failing = {check: F.col(arg).isNull() if kind == "not_null" else _ROW_CHECKS[arg]() for check, kind, arg in tests if kind in ("not_null", "rows")}
    listed = {check: arg for check, kind, arg in tests if kind == "accepted_values"}
    unique = {check: arg for check, kind, arg in tests if kind == "unique"}
    if not (failing or listed or unique):
        return None
    if len(unique) > 1:
        raise ValueError("a model can have one uniqueness test")
    key = F.col(*unique.values()) if unique else F.lit(None)
    outside = [
        F.when(F.col(col).isNotNull() & ~F.col(col).isin(list(values)), F.struct(F.lit(check).alias("check"), F.col(col).cast("string").alias("value")))
        for check, (col, values) in listed.items()
    ]
    if outside:
        found = F.array_distinct(F.flatten(F.collect_set(F.array_compact(F.array(*outside)))))
    else:
        found = F.lit(None).cast("array<struct<check:string,value:string>>")
    counts = [F.count_if(fails).alias(check) for check, fails in failing.items()]
    groups = df.groupBy(key.alias("_key")).agg(F.count(F.lit(1)).alias("_rows"), found.alias("_outside"), *counts)
    each = groups.select("*", F.posexplode_outer("_outside").alias("_at", "_bad"))
    counted = F.coalesce(F.col("_at"), F.lit(0)) == 0  # the first row of each group
    repeated = counted & F.col("_key").isNotNull() & (F.col("_rows") > 1)
    figures = {check: F.coalesce(F.sum(F.when(counted, F.col(check))), F.lit(0)) for check in failing}
    figures |= {check: F.count_distinct(F.when(F.col("_bad.check") == check, F.col("_bad.value"))) for check in listed}
    figures |= {check: F.count_if(repeated) for check in unique}
    return each.agg(*[figure.alias(check) for check, figure in figures.items()])


def run_checks(models: dict[str, DataFrame], tests=MODEL_TESTS) -> DataFrame:
    """Evaluate the model tests as one table of ``model, check, failures, status``.

    ``failures`` counts null rows for not_null, distinct repeating non-null values for
    unique, distinct non-null values outside the list for accepted_values, rows whose
    non-null key has no parent for relationships, and the violating rows of a business
    check. Relationships and the reconciliation of the marts read their own columns; all other
    tests of a model take one pass over it.
    """
    order = {(model, check): i for i, (model, check, _, _) in enumerate(tests)}
    parts: list[DataFrame] = []
    for model in dict.fromkeys(t[0] for t in tests):
        df = models[model]
        own = [t[1:] for t in tests if t[0] == model]
        for check, kind, arg in own:
            if kind == "relationships":
                col, parent, field = arg
                parts.append(_failure_count(check_relationships(df.select(col), col, models[parent], field), model, check))
            elif kind == "marts_reconcile":
                diff = check_marts_reconcile(models["fct_vacancies"], models["dim_recruiter_performance"])
                parts.append(_failure_count(diff, model, check))
            elif kind not in ("unique", "not_null", "accepted_values", "rows"):
                raise ValueError(f"unknown test kind {kind!r}")
        row = _failures_in_one_pass(df, own)
        if row is not None:
            parts.append(
                row.unpivot([], row.columns, "check", "failures").select(F.lit(model).alias("model"), "check", "failures")
            )
    results = parts[0]
    for part in parts[1:]:
        results = results.unionByName(part)
    ordinal = F.create_map(*[x for (m, c), i in order.items() for x in (F.lit(f"{m}|{c}"), F.lit(i))])
    return (
        results.select(
            "model",
            "check",
            F.col("failures").cast("bigint").alias("failures"),
            F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
        )
        .withColumn("_ord", ordinal[F.concat_ws("|", "model", "check")])
        .orderBy("_ord")
        .drop("_ord")
    )
