"""Report edge cases: empty inputs, zero divisors, ties, null groups and rounding.

Rows, names and figures built in this module are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql import Row

from hirelens import schemas
from hirelens.operators import checks, dashboard, kpis, marketing, rankings

D = dt.date


def _vacancy(**kw):
    # Made-up vacancy row for the test.
    base = dict(
        vacancy_id="V1", client_name="Acme", role_title="Analyst", department="Data", recruiter_id="R1",
        opened_date=D(2026, 1, 1), filled_date=D(2026, 1, 11), status="Filled", source_channel="Referral",
        monthly_fee_usd=Decimal("1000.00"), candidate_country="Chile",
    )
    return Row(**{**base, **kw})


def _lead(**kw):
    # Made-up marketing row for the test.
    base = dict(
        date=D(2026, 1, 5), channel="Email", ad_spend_usd=Decimal("0.00"), leads=10, qualified_leads=5,
        client_meetings=2, deals_closed=0, reported_at=dt.datetime(2026, 1, 6, 8),
    )
    return Row(**{**base, **kw})


def test_empty_inputs(spark):
    v = spark.createDataFrame([], schemas.VACANCIES)
    assert kpis.monthly_kpis(v).count() == 0
    banner = dashboard.kpi_banner(v).collect()[0]
    assert (banner["placements"], banner["new_mrr_usd"], banner["fill_rate_pct"], banner["avg_time_to_fill_days"]) == (
        0, Decimal("0.00"), None, None
    )
    assert [tuple(r) for r in checks.reconcile_revenue(v).collect()] == [(None, None, None)]
    assert rankings.monthly_revenue_growth(v).count() == 0


def test_fill_rate_rounds_exact_ties_half_up(spark):
    # 23 fills against 80 openings is exactly 28.75 %; the report shows 28.8.
    rows = [_vacancy(vacancy_id=f"V{i}", filled_date=D(2026, 1, 20) if i < 23 else None,
                     status="Filled" if i < 23 else "Open") for i in range(80)]
    got = kpis.monthly_kpis(spark.createDataFrame(rows, schemas.VACANCIES)).collect()[0]
    assert got["vacancies_opened"] == 80 and got["vacancies_filled"] == 23 and got["fill_rate_pct"] == 28.8


def test_zero_divisors_give_null(spark):
    m = spark.createDataFrame([_lead(leads=0, qualified_leads=0), _lead(channel="Google Ads", ad_spend_usd=None)], schemas.MARKETING_LEADS)
    f = {r["channel"]: r for r in marketing.channel_funnel(m).collect()}
    assert f["Email"]["cost_per_lead_usd"] is None and f["Email"]["lead_to_deal_pct"] is None
    assert f["Email"]["cost_per_deal_usd"] is None
    assert f["Google Ads"]["spend_usd"] is None and f["Google Ads"]["cost_per_lead_usd"] is None
    assert f["Google Ads"]["lead_to_qualified_pct"] == 50.0
    zero = marketing.channel_funnel(m, on_zero="zero").collect()
    assert {r["channel"]: r["cost_per_deal_usd"] for r in zero}["Email"] == 0.0


def test_leaderboard_ties_and_null_revenue(spark):
    r = spark.createDataFrame(
        [Row(recruiter_id=f"R{i}", recruiter_name=n, team=t, country=None, hire_date=None)
         for i, n, t in [(1, "Ana", "Tech"), (2, "Bo", "Tech"), (3, "Cy", None), (4, "Di", "Tech")]],
        schemas.RECRUITERS,
    )
    v = spark.createDataFrame(
        [
            _vacancy(vacancy_id="a", recruiter_id="R1", monthly_fee_usd=Decimal("100.00")),
            _vacancy(vacancy_id="b", recruiter_id="R2", monthly_fee_usd=Decimal("100.00")),
            _vacancy(vacancy_id="c", recruiter_id="R3", monthly_fee_usd=Decimal("50.00")),
            _vacancy(vacancy_id="d", recruiter_id="R4", monthly_fee_usd=None),
            _vacancy(vacancy_id="e", recruiter_id="R9", monthly_fee_usd=Decimal("999.00")),
        ],
        schemas.VACANCIES,
    )
    board = {x["recruiter_name"]: x for x in rankings.recruiter_leaderboard(v, r).collect()}
    assert set(board) == {"Ana", "Bo", "Cy", "Di"}
    assert (board["Ana"]["overall_rank"], board["Bo"]["overall_rank"], board["Cy"]["overall_rank"], board["Di"]["overall_rank"]) == (1, 1, 3, 4)
    assert board["Di"]["revenue_usd"] is None and board["Di"]["rank_in_team"] == 3
    assert board["Cy"]["rank_in_team"] == 1 and board["Cy"]["vs_team_avg_usd"] == 0.0
    assert board["Ana"]["vs_team_avg_usd"] == 0.0


def test_fastest_placement_prefers_fewest_days_then_smallest_id(spark):
    v = spark.createDataFrame(
        [
            _vacancy(vacancy_id="V3", opened_date=D(2026, 1, 1), filled_date=D(2026, 1, 6)),
            _vacancy(vacancy_id="V2", opened_date=D(2026, 1, 1), filled_date=D(2026, 1, 6)),
            _vacancy(vacancy_id="V1", opened_date=D(2025, 12, 1), filled_date=D(2026, 1, 9)),
            _vacancy(vacancy_id=None, opened_date=D(2026, 1, 1), filled_date=D(2026, 1, 6)),
            _vacancy(vacancy_id="V4", opened_date=None, filled_date=None),
        ],
        schemas.VACANCIES,
    )
    got = {r["month"]: (r["vacancy_id"], r["days_to_fill"]) for r in rankings.fastest_placement_per_month(v).collect()}
    assert got == {D(2026, 1, 1): ("V2", 5), None: ("V4", None)}


def test_approximate_p90_is_within_its_rank_tolerance(spark, mid_tables):
    exact = {}
    for r in pq.read_table(os.path.join(mid_tables, "vacancies.parquet")).to_pylist():
        if r["status"] == "Filled":
            key = (r["department"], r["role_title"])
            days = None if r["filled_date"] is None or r["opened_date"] is None else (r["filled_date"] - r["opened_date"]).days
            exact.setdefault(key, []).append(days)
    v = spark.read.parquet(os.path.join(mid_tables, "vacancies.parquet"))
    rows = kpis.time_to_fill_by_role(v).collect()
    assert rows
    for row in rows:
        values = sorted(d for d in exact[(row["department"], row["role_title"])] if d is not None)
        n = len(values)
        target = math.ceil(0.9 * n)
        slack = math.ceil(0.01 * n)
        allowed = {values[p - 1] for p in range(max(1, target - slack), min(n, target + slack) + 1)}
        assert row["p90_days_to_fill"] in allowed


def test_bucketed_rank_equals_window_rank(spark):
    import random

    from pyspark.sql import functions as F
    from pyspark.sql.window import Window

    from hirelens.functions.ranking import rank_descending

    random.seed(7)
    # Made-up values with ties, nulls and a null group.
    rows = [(random.choice(["a", "b", None]), random.choice([None, *range(-3000, 30_000, 137)]), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "team string, v int, id int")
    reuse = "spark.sql.exchange.reuse"
    for reused in ("true", "false"):
        spark.conf.set(reuse, reused)
        for by in ([], ["team"]):
            order = Window.partitionBy(*by).orderBy(F.desc_nulls_last("v"))
            window = {r["id"]: r["rank"] for r in df.withColumn("rank", F.rank().over(order)).collect()}
            bucketed = {r["id"]: r["rank"] for r in rank_descending(df, "v", by).collect()}
            assert window == bucketed and len(window) == len(rows)
    spark.conf.unset(reuse)
