"""What the status history says about the vacancy table: contradictions, and where the days to fill go."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions import days_between, filled_exact


def _normalized(status: str | Column) -> Column:
    return F.lower(F.trim(status))


def status_history_reconciliation(v: DataFrame, changes: DataFrame) -> DataFrame:
    """Vacancies that their status history contradicts, and ids that only one of the two tables has.

    Returns ``vacancy_id, status, filled_date, last_status, last_changed_on, findings`` for each
    vacancy row with a finding (repeated rows count) and for each id found only in the history:

    * ``no history``: the vacancy has no status change;
    * ``no vacancy``: the history's id isn't in the vacancy table;
    * ``status differs``: the last change has another status, apart from case and outer spaces;
    * ``fill date differs``: both say filled, but on different days.

    The last change is that of the latest day, and on equal days of the greatest ``change_id``.
    Vacancies without an id are left out. The history shrinks to one row for each id before the join.
    """
    last = (
        changes.groupBy("vacancy_id")
        .agg(F.max(F.struct("changed_on", "change_id", "status")).alias("last"))
        .select("vacancy_id", F.col("last.status").alias("last_status"), F.col("last.changed_on").alias("last_changed_on"))
    )
    stored = v.where(F.col("vacancy_id").isNotNull()).select("vacancy_id", "status", "filled_date", F.lit(True).alias("stored"))
    no_history, no_vacancy = F.col("last_changed_on").isNull(), F.col("stored").isNull()
    in_both = ~no_history & ~no_vacancy
    same_status = _normalized("status").eqNullSafe(_normalized("last_status"))
    same_day = F.col("filled_date").eqNullSafe(F.col("last_changed_on"))
    found = F.array(
        F.when(no_history, "no history"),
        F.when(no_vacancy, "no vacancy"),
        F.when(in_both & ~same_status, "status differs"),
        F.when(in_both & same_status & (_normalized("status") == "filled") & ~same_day, "fill date differs"),
    )
    return (
        stored.join(last, "vacancy_id", "full")
        .select("vacancy_id", "status", "filled_date", "last_status", "last_changed_on", F.array_compact(found).alias("findings"))
        .where(F.size("findings") > 0)
    )


def time_to_fill_breakdown(v: DataFrame, changes: DataFrame) -> DataFrame:
    """Mean days to fill per department and role, split into open, on-hold and closed days.

    Every day from the opening until the day before the fill has the status of the vacancy's latest
    change up to that day: ``on hold``, closed (``filled`` or ``cancelled``, before it was reopened),
    or open, as are days before the first change. Vacancies count if their status is exactly
    ``Filled`` and they weren't filled before they opened; repeated rows count each time.

    Only the last change of a day matters, so no vacancy has more periods than there are days. Just
    the on-hold and closed periods are joined; open days are what is left of the days to fill.
    """
    placed = v.where(filled_exact() & (F.col("filled_date") >= F.col("opened_date")))
    role = ["department", "role_title"]
    by_day = Window.partitionBy("vacancy_id").orderBy("changed_on")
    periods = (
        changes.groupBy("vacancy_id", "changed_on")
        .agg(_normalized(F.max(F.struct("change_id", "status"))["status"]).alias("held"))
        .withColumn("until", F.lead("changed_on").over(by_day))
        .where(F.col("held").isin("on hold", "filled", "cancelled"))
    )
    # least() skips nulls, so the last period lasts until the fill.
    inside = days_between(F.least("until", "filled_date"), F.greatest("changed_on", "opened_date"))
    stopped = (
        placed.select("vacancy_id", *role, "opened_date", "filled_date")
        .join(periods, "vacancy_id")
        .select(*role, F.lit(0).alias("placements"), F.lit(0).alias("days"), (F.col("held") == "on hold").alias("on_hold"), inside.alias("stopped"))
        .where("stopped > 0")
    )
    whole = placed.select(
        *role, F.lit(1).alias("placements"), days_between("filled_date", "opened_date").alias("days"), F.lit(False).alias("on_hold"), F.lit(0).alias("stopped")
    )
    sums = whole.union(stopped).groupBy(*role).agg(
        F.sum("placements").alias("placements"),
        F.sum("days").alias("days"),
        F.sum(F.when(F.col("on_hold"), F.col("stopped")).otherwise(0)).alias("on_hold_days"),
        F.sum(F.when(F.col("on_hold"), 0).otherwise(F.col("stopped"))).alias("closed_days"),
    )
    open_days = F.col("days") - F.col("on_hold_days") - F.col("closed_days")
    return sums.select(
        *role,
        "placements",
        (F.col("days") / F.col("placements")).alias("avg_days_to_fill"),
        (open_days / F.col("placements")).alias("avg_open_days"),
        (F.col("on_hold_days") / F.col("placements")).alias("avg_on_hold_days"),
        (F.col("closed_days") / F.col("placements")).alias("avg_closed_days"),
    )
