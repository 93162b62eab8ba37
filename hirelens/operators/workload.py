"""How many vacancies are open at a time, and for how long, from the status history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions import days_between, filled_exact

#: Statuses, lower-cased and trimmed, in which a vacancy needs no more work.
CLOSED = ("filled", "cancelled")


def recruiter_workload_at_month_end(
    v: DataFrame, changes: DataFrame, r: DataFrame, first: dt.date, last: dt.date
) -> DataFrame:
    """``month_end, recruiter_id, open_vacancies`` for each month from ``first`` to ``last``.

    A vacancy is open from its opening date until its latest status change by the month end
    closes it; a reopened one counts again. Recruiters without open vacancies get 0, and
    vacancies without a recruiter count under a null id.

    Only the last change of a month matters, so the history shrinks to one row per vacancy
    and month before it is gathered: no vacancy holds more entries than there are months.
    """
    first, last = first.replace(day=1), last.replace(day=1)
    months = (last.year - first.year) * 12 + last.month - first.month

    def month_of(date: str) -> Column:
        """Months since ``first``; earlier dates count as the first month."""
        since = (F.year(date) - first.year) * 12 + F.month(date) - first.month
        return F.greatest(since, F.lit(0))

    closed = F.coalesce(F.lower(F.trim("status")).isin(*CLOSED), F.lit(False))
    history = (
        changes.where(F.col("changed_on") <= F.last_day(F.lit(last)))
        .groupBy("vacancy_id", month_of("changed_on").alias("month"))
        .agg(F.max(F.struct("changed_on", "change_id", closed.alias("closed")))["closed"].alias("closed"))
        .groupBy("vacancy_id")
        .agg(F.collect_list(F.struct("month", "closed")).alias("history"))
    )
    openings = (
        v.where(F.col("vacancy_id").isNotNull() & (F.col("opened_date") <= F.last_day(F.lit(last))))
        .groupBy("vacancy_id", "recruiter_id")
        .agg(F.min(month_of("opened_date")).alias("opened"))
    )

    def still_open(month: Column) -> Column:
        latest = F.array_max(F.filter("history", lambda h: h["month"] <= month))
        return ~F.coalesce(latest["closed"], F.lit(False))

    open_months = F.filter(F.sequence("opened", F.lit(months)), still_open)
    counted = openings.join(history, "vacancy_id", "left").select(
        F.explode(open_months).alias("month"), "recruiter_id", F.lit(1).alias("open")
    )
    everyone = r.select("recruiter_id").union(v.select("recruiter_id")).distinct()
    idle = everyone.select(
        F.explode(F.sequence(F.lit(0), F.lit(months))).alias("month"), "recruiter_id", F.lit(0).alias("open")
    )
    return (
        counted.union(idle)
        .groupBy("month", "recruiter_id")
        .agg(F.sum("open").alias("open_vacancies"))
        .select(F.last_day(F.add_months(F.lit(first), F.col("month"))).alias("month_end"), "recruiter_id", "open_vacancies")
    )


def _watched(v: DataFrame, changes: DataFrame, as_of: dt.date) -> DataFrame:
    """The vacancies opened by ``as_of``, with how many days each was watched and how that ended.

    ``is_filled`` and ``is_cancelled`` say whether that happened by then; if neither did, the vacancy was still open.
    """
    end = F.lit(as_of)
    cancelled = (
        changes.where((F.lower(F.trim("status")) == "cancelled") & (F.col("changed_on") <= end))
        .groupBy("vacancy_id")
        .agg(F.max("changed_on").alias("cancelled_on"))
    )
    opened = v.where(F.col("opened_date") <= end).select("vacancy_id", "department", "opened_date", "filled_date", "status")
    usable = opened.where(~filled_exact() | F.coalesce(F.col("filled_date") >= F.col("opened_date"), F.lit(False)))
    was_cancelled = (F.col("status") == "Cancelled") & (F.col("cancelled_on") >= F.col("opened_date"))
    until = F.when(filled_exact(), F.least("filled_date", end)).when(was_cancelled, F.col("cancelled_on")).otherwise(end)
    return usable.join(cancelled, "vacancy_id", "left").select(
        "department",
        "status",
        "filled_date",
        days_between(until, "opened_date").alias("days_open"),
        (filled_exact() & (F.col("filled_date") <= end)).alias("is_filled"),
        F.coalesce(was_cancelled, F.lit(False)).alias("is_cancelled"),
    )


def unfilled_share_by_days_open(v: DataFrame, changes: DataFrame, as_of: dt.date) -> DataFrame:
    """``department, days_open, at_risk, filled, unfilled_pct``: the Kaplan-Meier curve of fills.

    Averages over placements leave out vacancies that are still open or were cancelled. Here
    they count for as long as they were watched: until they were cancelled, or until ``as_of``.
    There is one row for each number of days after which a vacancy of the department was
    filled. Filled vacancies without a fill date, or with one before the opening, are left out.

    Vacancies are counted per department and number of days first, so the running totals see
    at most one row per day of the period.
    """
    counts = (
        _watched(v, changes, as_of)
        .groupBy("department", "days_open")
        .agg(F.count(F.lit(1)).alias("watched"), F.count_if("is_filled").alias("filled"))
    )
    longest_first = Window.partitionBy("department").orderBy(F.desc("days_open"))
    shortest_first = Window.partitionBy("department").orderBy("days_open")
    left = F.product(1 - F.col("filled") / F.col("at_risk")).over(shortest_first)
    return (
        counts.withColumn("at_risk", F.sum("watched").over(longest_first))
        .where("filled > 0")
        .select("department", "days_open", "at_risk", "filled", (100 * left).alias("unfilled_pct"))
    )


def new_mrr_forecast(v: DataFrame, changes: DataFrame, as_of: dt.date, months: int) -> DataFrame:
    """Fills and monthly revenue to expect from the vacancies open at ``as_of``, next to what came.

    Returns ``department, month, open_vacancies, expected_fills, expected_mrr_usd, actual_fills`` for
    the ``months`` after ``as_of``, which is the last day of a month. A vacancy open for d days is
    filled within a month with the chance that the department's curve of unfilled vacancies
    gives to those that lasted d days. A fill brings the department's mean fee so far.

    Open vacancies are counted per department and days open first; the curve has one point for each day.
    """
    if (as_of + dt.timedelta(days=1)).day != 1:
        raise ValueError("as_of must be the last day of a month")
    starts = [as_of + dt.timedelta(days=1)]
    while len(starts) <= months:
        starts.append((starts[-1] + dt.timedelta(days=31)).replace(day=1))
    ahead = [(first, (first - starts[0]).days, (after - starts[0]).days) for first, after in zip(starts, starts[1:])]

    still_open = _watched(v, changes, as_of).where(~F.coalesce("is_filled", F.lit(False)) & ~F.col("is_cancelled"))
    came = [F.count_if(filled_exact() & (F.trunc("filled_date", "month") == F.lit(first))) for first, _, _ in ahead]
    each_month = F.array(
        *[
            F.struct(F.lit(first).alias("month"), F.lit(a).alias("a"), F.lit(b).alias("b"), n.alias("came"))
            for (first, a, b), n in zip(ahead, came)
        ]
    )
    waiting = still_open.groupBy("department", "days_open").agg(F.count(F.lit(1)).alias("n"), each_month.alias("months"))
    curve = (
        unfilled_share_by_days_open(v, changes, as_of)
        .groupBy(F.col("department").alias("of"))
        .agg(F.collect_list(F.struct("days_open", (F.col("unfilled_pct") / 100).alias("left"))).alias("curve"))
    )
    fees = (
        v.where(filled_exact() & (F.col("filled_date") <= F.lit(as_of)))
        .groupBy(F.col("department").alias("paid_by"))
        .agg((F.sum("monthly_fee_usd").cast("double") / F.nullif(F.count("monthly_fee_usd"), F.lit(0))).alias("fee"))
    )

    def left(days: Column) -> Column:
        """Share of vacancies still unfilled after ``days``."""
        return F.coalesce(F.array_max(F.filter("curve", lambda point: point["days_open"] <= days))["left"], F.lit(1.0))

    days = F.col("days_open")
    chance = (left(days + F.col("m.a")) - left(days + F.col("m.b"))) / left(days)
    forecast = (
        waiting.join(curve, F.col("department").eqNullSafe(F.col("of")), "left")
        .select("department", "days_open", "n", "curve", F.explode("months").alias("m"))
        .groupBy("department", "m.month")
        .agg(F.sum("n").alias("open_vacancies"), F.sum(F.col("n") * chance).alias("expected_fills"), F.sum("m.came").alias("actual_fills"))
    )
    return forecast.join(fees, F.col("department").eqNullSafe(F.col("paid_by")), "left").select(
        "department",
        "month",
        "open_vacancies",
        "expected_fills",
        (F.col("expected_fills") * F.col("fee")).alias("expected_mrr_usd"),
        "actual_fills",
    )
