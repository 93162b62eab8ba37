"""Vacancy KPIs for every combination of dashboard filters."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions import mean_of, rate_pct

#: The columns that dashboards filter and group by.
DIMENSIONS = ("opened_month", "department", "source_channel", "recruiter_team", "candidate_country")

#: Every grouping, as the tuple of its dimensions in the order above.
GROUPINGS = [by for n in range(len(DIMENSIONS) + 1) for by in combinations(DIMENSIONS, n)]


def _sort_orders() -> list[list[str]]:
    """Orders of the dimensions such that each grouping is the start of one of them."""
    n = len(DIMENSIONS)
    return [[DIMENSIONS[(first + step * i) % n] for i in range(n)] for step in (1, 2) for first in range(n)]


def _grouped_by() -> Column:
    return F.concat_ws(",", *[F.when(F.grouping(name) == 0, name) for name in DIMENSIONS])


def _client_counts(facts: DataFrame) -> DataFrame:
    """``grouped_by``, the dimensions and ``clients``: how many different clients each combination has.

    A client counts in the first of its rows that has the combination. Sorted by the dimensions of a
    grouping, that is the row in which one of them changes. So different clients become sums over
    rows, and no client's name has to be kept for each of the 32 groupings.
    """
    pairs = facts.where(F.col("client_name").isNotNull()).select("client_name", *DIMENSIONS).distinct()
    firsts: dict[tuple[str, ...], str] = {}
    for order in _sort_orders():
        before = F.lag(F.struct(*order)).over(Window.partitionBy("client_name").orderBy(*order))
        pairs = pairs.withColumn("_before", before)
        flags = {}
        for n in range(len(order) + 1):
            by = tuple(name for name in DIMENSIONS if name in order[:n])
            if by not in firsts:
                firsts[by] = f"_first{len(firsts)}"
                changed = F.col("_before").isNull()
                for name in by:
                    changed |= ~F.col(name).eqNullSafe(F.col(f"_before.{name}"))
                flags[firsts[by]] = changed.cast("int")
        pairs = pairs.withColumns(flags).drop("_before")
    cells = pairs.groupBy(*DIMENSIONS).agg(*[F.sum(flag).alias(flag) for flag in firsts.values()])
    sums = cells.cube(*DIMENSIONS).agg(_grouped_by().alias("grouped_by"), *[F.sum(flag).alias(flag) for flag in firsts.values()])
    own = F.coalesce(*[F.when(F.col("grouped_by") == ",".join(by), F.col(flag)) for by, flag in firsts.items()])
    return sums.select("grouped_by", *DIMENSIONS, own.alias("clients"))


def vacancy_kpi_cube(facts: DataFrame) -> DataFrame:
    """The KPIs of the vacancy facts for each subset of ``DIMENSIONS`` and each combination of its values.

    ``grouped_by`` names the subset's dimensions, joined by commas; the others are null in its rows.
    The KPIs follow the rules of the recruiter scorecard; ``clients`` counts different client names.

    Many vacancies share their dimensions and days to fill. So the facts are first counted for each
    such combination, and only these counts go into the 32 groupings.
    """
    counts = facts.groupBy(*DIMENSIONS, F.when(F.col("is_filled"), F.col("days_to_fill")).alias("days")).agg(
        F.count(F.lit(1)).alias("opened"),
        F.count_if("is_filled").alias("filled"),
        F.sum("annual_contract_value_usd").alias("revenue"),
    )
    by_days = counts.groupingSets([[*by, "days"] for by in GROUPINGS], *DIMENSIONS, "days").agg(
        _grouped_by().alias("grouped_by"), *[F.sum(c).alias(c) for c in ("opened", "filled", "revenue")]
    )
    cube = by_days.unionByName(_client_counts(facts), allowMissingColumns=True).groupBy("grouped_by", *DIMENSIONS).agg(
        F.sum("opened").alias("vacancies_opened"),
        F.coalesce(F.sum("clients"), F.lit(0)).alias("clients"),
        F.sum("filled").alias("vacancies_filled"),
        F.percentile("days", 0.5, F.col("opened")).alias("median_days_to_fill"),
        F.sum(F.col("days") * F.col("opened")).alias("days_sum"),
        F.sum(F.when(F.col("days").isNotNull(), F.col("opened"))).alias("days_n"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue_generated_usd"),
    )
    return cube.select(
        "grouped_by",
        *DIMENSIONS,
        "vacancies_opened",
        "clients",
        "vacancies_filled",
        rate_pct("vacancies_filled", "vacancies_opened").alias("fill_rate_pct"),
        "median_days_to_fill",
        mean_of("days_sum", "days_n").alias("avg_days_to_fill"),
        "revenue_generated_usd",
    )


def cube_view(cube: DataFrame, *by: str, **where: object) -> DataFrame:
    """The KPIs per value of the dimensions ``by``, for the vacancies with the given values of others.

    ``cube_view(cube, "opened_month", department="Data")`` is the monthly trend of one department;
    a value of None picks the rows without one. Only the rows of one grouping are read.
    """
    unknown = {*by, *where} - set(DIMENSIONS)
    if unknown or set(by) & set(where):
        raise ValueError(f"name each of {DIMENSIONS} at most once")
    rows = cube.where(F.col("grouped_by") == ",".join(d for d in DIMENSIONS if d in by or d in where))
    for name, value in where.items():
        rows = rows.where(F.col(name).eqNullSafe(F.lit(value)))
    return rows.drop("grouped_by", *[d for d in DIMENSIONS if d not in by])
