"""Cleaning and validation of the raw vacancy export, and the run's quality report.

The steps are whole-table transforms applied in order: trim every text field, keep the
first row per trimmed vacancy id in file order, normalize client names, fees and dates,
then list each row's rule failures. ``validate_export`` chains them; with ``per_file``
each export file is cleaned on its own, as a daily run over that file alone would.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from hirelens import schemas
from hirelens.functions import ascii_title_case, iso_from_us_date, pack_fields, parse_fee, strip_space, unpack_fields

# Rule failure labels emitted by the cleaning job, in rule order. Downstream consumers
# of the invalid rows and the quality report match on these exact texts.
ISSUE_MISSING_RECRUITER = "recruiter_id faltante"
ISSUE_FILLED_NO_DATE = "Filled sin filled_date"
ISSUE_FILLED_NO_FEE = "Filled sin fee valido"
ISSUE_FILLED_BEFORE_OPENED = "filled_date anterior a opened_date"
ISSUE_LABELS = (ISSUE_MISSING_RECRUITER, ISSUE_FILLED_NO_DATE, ISSUE_FILLED_NO_FEE, ISSUE_FILLED_BEFORE_OPENED)

FILE_ORDER = ("source_file", "line_no")


def trim_strings(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Strip Unicode white space and U+FEFF from both ends of text columns; null becomes ''."""
    targets = set(cols) if cols is not None else {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.select(
        *[strip_space(F.coalesce(F.col(c), F.lit(""))).alias(c) if c in targets else F.col(c) for c in df.columns]
    )


def dedupe_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = FILE_ORDER, count_as: str | None = None
) -> DataFrame:
    """Keep the first row per key in ``order_by`` order; later rows with the key are dropped.

    The first row is a ``min`` over a struct that leads with the ordering columns, so
    Spark reduces each key map-side before the shuffle and a key held by a large share of
    the rows (such as a blank id) never gathers in one task. With ``count_as`` the number
    of input rows per key is kept in that column.
    """
    keys = list(keys)
    order_by = list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by + rest])
    aggs = [F.min(packed).alias("_first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    kept = df.groupBy(*keys).agg(*aggs)
    extra = [count_as] if count_as else []
    return kept.select(*[F.col(c) if c in keys else F.col(f"_first.{c}").alias(c) for c in df.columns], *extra)


def normalize_names(df: DataFrame, cols: Sequence[str] = ("client_name",)) -> DataFrame:
    """Title-case names on ASCII word starts (``o'neil-smith`` gives ``O'Neil-Smith``)."""
    return df.withColumns({c: ascii_title_case(F.coalesce(F.col(c), F.lit(""))) for c in cols})


def normalize_money(df: DataFrame, cols: Sequence[str] = ("monthly_fee_usd",)) -> DataFrame:
    """Read fees from free text as decimal(10,2); blank or unreadable text gives null."""
    return df.withColumns({c: parse_fee(F.col(c)) for c in cols})


def normalize_dates(df: DataFrame, cols: Sequence[str] = ("opened_date", "filled_date")) -> DataFrame:
    """Rewrite ``MM/DD/YYYY`` text as ``YYYY-MM-DD``; ``''`` becomes null; other text stays."""
    return df.withColumns({c: iso_from_us_date(F.col(c)) for c in cols})


def issue_list() -> Column:
    """The labels of the rules a cleaned row fails, in rule order."""
    filled = F.col("status") == F.lit("Filled")
    opened, closed = F.col("opened_date"), F.col("filled_date")
    return F.array_compact(
        F.array(
            F.when(F.coalesce(F.col("recruiter_id"), F.lit("")) == F.lit(""), F.lit(ISSUE_MISSING_RECRUITER)),
            F.when(filled & closed.isNull(), F.lit(ISSUE_FILLED_NO_DATE)),
            F.when(filled & F.col("monthly_fee_usd").isNull(), F.lit(ISSUE_FILLED_NO_FEE)),
            F.when(opened.isNotNull() & closed.isNotNull() & (closed < opened), F.lit(ISSUE_FILLED_BEFORE_OPENED)),
        )
    )


def validate_rows(df: DataFrame) -> DataFrame:
    """Add ``_issues`` (failed rule labels) and ``_valid`` (no failures)."""
    return df.withColumn("_issues", issue_list()).withColumn("_valid", F.size("_issues") == 0)


def validate_export(raw: DataFrame, per_file: bool = False, mark_latest: bool = False, lines_once: bool = False) -> DataFrame:
    """Trim, keep the first row per trimmed id, normalize and validate the raw export.

    Returns one row per trimmed ``vacancy_id`` (per file and id with ``per_file``) with the
    cleaned columns, ``_valid``, ``_issues`` and ``_copies``, the number of raw rows that
    shared the key. Only the key and the file name are trimmed before the shuffle that
    keeps the first row; the other fields are trimmed and normalized after it, on the
    surviving rows and with the parallelism of the shuffle rather than of the input
    splits. Trimming commutes with choosing the row, so the result is the same.

    Most ids have few rows, so reducing them before the shuffle would sort, and spill, every input
    split for little. They are shuffled once by id instead. Rows without an id may be many and
    are reduced before the shuffle. With ``mark_latest``, ``_latest`` tells each id's valid row
    from the last file by name that has one. With ``lines_once`` copies of a line count as one row.
    The other text fields travel as one text, since they take up most of the shuffle.
    """
    keys = ["vacancy_id", "source_file"] if per_file else ["vacancy_id"]
    text_cols = [c for c in schemas.RAW_TEXT_COLUMNS if c != "vacancy_id"]
    vacancy_id, source_file = [strip_space(F.coalesce(c, F.lit(""))).alias(c) for c in ("vacancy_id", "source_file")]
    keyed = raw.select(vacancy_id, pack_fields(*text_cols).alias("_text"), source_file, "line_no", "extracted_at")
    latest = F.max(F.when(F.col("_valid"), F.col("source_file"))).over(Window.partitionBy("vacancy_id"))

    def validate(rows: DataFrame) -> DataFrame:
        if lines_once:
            rows = rows.dropDuplicates(["vacancy_id", *FILE_ORDER])
        first = dedupe_keep_first(rows, keys, FILE_ORDER, count_as="_copies")
        fields = first.select("*", *unpack_fields("_text", text_cols)).drop("_text")
        cleaned = normalize_dates(normalize_money(normalize_names(trim_strings(fields, text_cols))))
        validated = validate_rows(cleaned).select(*schemas.CLEAN_COLUMNS, "_valid", "_issues", "_copies")
        if mark_latest:
            validated = validated.withColumn("_latest", F.col("_valid") & F.col("source_file").eqNullSafe(latest))
        return validated

    named = F.col("vacancy_id") != ""
    rows = keyed.where(named)
    # Without marks an id's rows from several files needn't meet, and each task gets neighbouring files.
    by_file = per_file and not mark_latest
    dealt = rows.repartitionByRange("source_file", "vacancy_id") if by_file else rows.repartition("vacancy_id")
    return validate(dealt).unionByName(validate(keyed.where(~named)))


def validated_rows(validated: DataFrame) -> DataFrame:
    """The published validated rows: cleaned columns with ``_valid`` and ``_issues``."""
    return validated.select(*schemas.CLEAN_COLUMNS, "_valid", "_issues")


def valid_records(validated: DataFrame) -> DataFrame:
    """Rows passing every rule, without the internal flag columns."""
    return validated.where(F.col("_valid")).select(*schemas.CLEAN_COLUMNS)


def invalid_records(validated: DataFrame) -> DataFrame:
    """Rejected rows with their ``_issues``, to be kept apart and fixed at the source."""
    return validated.where(~F.col("_valid")).select(*schemas.CLEAN_COLUMNS, "_issues")


def _report_aggregates() -> list[Column]:
    invalid = ~F.col("_valid")
    revenue = F.when(F.col("_valid") & (F.col("status") == F.lit("Filled")), F.col("monthly_fee_usd"))
    return [
        F.coalesce(F.sum("_copies"), F.lit(0)).cast(LongType()).alias("rows_in"),
        F.count(F.lit(1)).alias("_keys"),
        F.count_if(F.col("_valid")).alias("rows_valid"),
        F.count_if(invalid).alias("rows_invalid"),
        *[
            F.count_if(invalid & F.array_contains("_issues", label)).alias(f"_issue{i}")
            for i, label in enumerate(ISSUE_LABELS)
        ],
        F.coalesce(F.round(F.sum(revenue), 0), F.lit(0)).cast(LongType()).alias("total_monthly_revenue_usd"),
    ]


def _report_columns() -> list[Column]:
    removed = F.col("rows_in") - F.col("_keys")
    balanced = F.col("rows_in") == removed + F.col("rows_valid") + F.col("rows_invalid")
    counts = F.map_from_arrays(
        F.array(*[F.lit(label) for label in ISSUE_LABELS]),
        F.array(*[F.col(f"_issue{i}") for i in range(len(ISSUE_LABELS))]),
    )
    return [
        "rows_in",
        removed.alias("duplicates_removed"),
        "rows_valid",
        "rows_invalid",
        F.when(balanced, F.lit("OK")).otherwise(F.lit("MISMATCH")).alias("reconciliation_check"),
        F.map_filter(counts, lambda _, n: n > 0).alias("issues_breakdown"),
        "total_monthly_revenue_usd",
    ]


def quality_report(validated: DataFrame, source_file: str, executed_at: dt.datetime) -> DataFrame:
    """One report row for a run over ``validated`` (from ``validate_export``).

    ``rows_in`` counts the raw rows, ``duplicates_removed`` the raw rows beyond the first
    per trimmed id; the reconciliation checks ``rows_in`` against the three parts. The
    issue breakdown maps each label to its number of invalid rows; revenue sums the fees
    of valid Filled rows, rounded half up to a whole number.
    """
    stats = validated.agg(*_report_aggregates()).select(*_report_columns())
    return stats.select(
        F.lit(executed_at).cast("timestamp").alias("executed_at"),
        F.lit(source_file).alias("source_file"),
        *[c for c in stats.columns],
    )


def quality_report_per_file(validated: DataFrame) -> DataFrame:
    """One report row per export file, from ``validate_export(raw, per_file=True)``."""
    return validated.groupBy("source_file").agg(*_report_aggregates()).select("source_file", *_report_columns())


def typed_vacancies(clean: DataFrame) -> DataFrame:
    """Clean text rows in the typed vacancy schema, so the models and reports can read them.

    Dates become dates only from text of exactly ``YYYY-MM-DD`` naming a real day; other
    text (``2026-13-45``, ``3/5/2026``, a date with a time) becomes null.
    """
    from hirelens.functions import strict_iso_date

    return clean.select(
        *[
            strict_iso_date(F.col(c)).alias(c) if c in ("opened_date", "filled_date") else F.col(c)
            for c in schemas.RAW_TEXT_COLUMNS
        ]
    )
