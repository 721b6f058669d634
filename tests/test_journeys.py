"""Page flow, the ordered funnel, attribution and visitor summaries, on made-up rows and against plain versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from funnelkit.operators import hub, journeys, visitors
from funnelkit.plans import jobs
from funnelkit.schemas import RAW_SCHEMAS

START = dt.datetime(2014, 3, 1, 12)
PAGES = ["/home", "/lander-1", "/products", "/p/bear", "/cart", "/shipping", "/billing", "/thank-you", None]
STAGES = ["products", "cart", "shipping", "billing", "thank-you"]


def made_up_hits(n_busy: int = 3000) -> list[tuple]:
    """Hits with ties, nulls and repeats; session 1 is a busy one whose hits share their seconds."""
    rng = random.Random(11)
    rows = []
    for i in range(n_busy):
        rows.append((i, START + dt.timedelta(seconds=rng.randrange(200), microseconds=rng.randrange(3)), 1, rng.choice(PAGES)))
    for session in range(2, 300):
        at = START
        for page in rng.choices(PAGES, k=rng.randint(1, 9)) + (PAGES[2:] if session % 3 == 0 else []):
            at += dt.timedelta(seconds=rng.choice([0, 1, 40]), microseconds=rng.choice([0, 250_000]))
            rows.append((len(rows), rng.choice([at, at, at, None]), session, page))
    return [*rows, *rows[:50], (None, None, 5, None), (7, START, None, "/home")]


def in_order(rows: list[tuple]) -> dict[int, list[tuple]]:
    sessions: dict[int, list[tuple]] = {}
    for row in set(rows):
        if row[2] is not None:
            sessions.setdefault(row[2], []).append(row)
    for hits in sessions.values():
        hits.sort(key=lambda r: (r[1] is None, r[1] or START, r[0] is not None, r[0] or 0, r[3] is not None, r[3] or ""))
    return sessions


@pytest.fixture(scope="module")
def hits(spark):
    return spark.createDataFrame(made_up_hits(), RAW_SCHEMAS["website_pageviews"])


def page_type(url: str | None) -> str:
    names = {"/home": "home", "/lander-1": "lander", "/products": "product", "/thank-you": "thank_you"}
    return names.get(url, url[1:] if url in ("/cart", "/shipping", "/billing") else "other")


@pytest.mark.parametrize("row_limit", [1_000_000, 100, 3])
def test_page_transitions_of_busy_sessions(hits, row_limit):
    expected: dict[tuple[str, str], int] = {}
    for session in in_order(made_up_hits()).values():
        types = [page_type(r[3]) for r in session]
        for pair in zip(types, [*types[1:], "exit"], strict=True):
            expected[pair] = expected.get(pair, 0) + 1
    got = journeys.page_transitions(hits, row_limit).collect()
    assert {(r.page_type, r.next_page_type): r.transitions for r in got} == expected


def test_ordered_funnel_matches_a_walk_through_each_session(spark, hits):
    passed, took = [0] * 6, [0] * 6
    sessions = in_order(made_up_hits())
    for session in range(1, 302):
        stage, before = 0, None
        for _, at, _, url in sessions.get(session, []):
            if at is None:
                continue
            before = before or at
            if stage < 5 and url and STAGES[stage] in url:
                stage += 1
                passed[stage] += 1
                took[stage] += (at - before) // dt.timedelta(microseconds=1)
                before = at
        passed[0] += 1
    rollup = spark.range(1, 302).withColumnRenamed("id", "website_session_id")
    got = journeys.ordered_funnel(rollup, hits).orderBy("stage_order").collect()
    assert passed[5] > 10 and [r.stage_sessions for r in got] == passed
    assert [r.avg_step_seconds for r in got][1:] == pytest.approx(
        [took[i] / passed[i] / 1e6 for i in range(1, 6)], abs=0.0051
    )
    assert got[0].step_rate is None and got[0].avg_step_seconds is None


def sessions_of(spark, visits: list[tuple[int, str, int]]):
    rows = [(i, u, START + dt.timedelta(hours=i), s, o) for i, (u, s, o) in enumerate(visits)]
    return spark.createDataFrame(
        rows, "website_session_id long, user_id long, created_at timestamp_ntz, traffic_source_type string, orders long"
    )


def test_attribution_by_hand(spark):
    # Paths: a b order; a none; b order, then a none.  From a: b, none, none.  From b: order, order.
    visits = [(1, "a", 0), (1, "b", 1), (2, "a", 0), (3, "b", 1), (3, "a", 0), (None, "c", 1)]
    got = {r.traffic_source_type: r for r in journeys.multi_touch_attribution(sessions_of(spark, visits)).collect()}
    # p = 3/4 * 1/3 + 1/4 = 1/2; without a 1/4 is left, without b nothing.
    assert set(got) == {"a", "b"}
    assert [got[c].removal_effect for c in "ab"] == pytest.approx([0.5, 1.0])
    assert [got[c].attributed_orders for c in "ab"] == pytest.approx([2 / 3, 4 / 3])
    assert [got[c].last_touch_orders for c in "ab"] == [0, 2]


def test_attribution_with_split_visitors_and_without_orders(spark):
    rng = random.Random(2)
    visits = [(rng.choice([1, 1, 2, 3, 4]), rng.choice("abc"), rng.choice([0, 0, 0, 2])) for _ in range(400)]
    plain, split = (journeys.multi_touch_attribution(sessions_of(spark, visits), n).collect() for n in (10**6, 5))
    assert sorted(plain) == sorted(split)
    assert sum(r.attributed_orders for r in plain) == pytest.approx(sum(o for _, _, o in visits))
    none = journeys.multi_touch_attribution(sessions_of(spark, [(1, "a", 0), (1, "b", 0)])).collect()
    assert {tuple(r)[2:] for r in none} == {(0, 0.0, 0.0)}
    assert journeys.multi_touch_attribution(sessions_of(spark, [(1, "a", 0)]).limit(0)).collect() == []


def test_active_visitors_are_close_to_exact_counts(spark, sf_mid, scratch_dir):
    sessions = spark.read.parquet(f"{sf_mid}/website_sessions.parquet")
    rollup = hub.session_rollup(sessions).where("user_id is not null and session_date is not null").cache()
    late = F.col("session_date") >= F.lit(dt.date(2014, 1, 1))
    path = f"{scratch_dir}/summaries"
    visitors.add_visitor_summaries(rollup.where(~late), path)
    first = set(spark.read.parquet(path).inputFiles())
    visitors.add_visitor_summaries(rollup.where(late), path)
    stored = spark.read.parquet(path)
    assert first < set(stored.inputFiles())

    got = visitors.active_visitors(stored).toPandas().set_index(["session_date", "traffic_source_type"])
    rows = rollup.select("session_date", "traffic_source_type", "user_id").distinct().toPandas()
    assert len(got) == rows.groupby("session_date")["traffic_source_type"].nunique().sum() + rows["session_date"].nunique()
    for day in sorted(rows["session_date"].unique())[::97]:
        for days in (1, 7, 30):
            part = rows[(rows["session_date"] <= day) & (rows["session_date"] > day - dt.timedelta(days=days))]
            exact = part["user_id"].nunique()
            assert abs(got.loc[(day, "all"), f"visitors_{days}d"] - exact) <= max(1, 0.05 * exact)

    mobile = visitors.distinct_visitors(stored, dt.date(2013, 1, 1), dt.date(2013, 12, 31), ("mobile",), ("paid_gsearch", "direct"))
    exact = rollup.where("year(session_date) = 2013 and device_type = 'mobile'").where(
        F.col("traffic_source_type").isin("paid_gsearch", "direct")
    ).select("user_id").distinct().count()
    assert exact > 100 and mobile.first()[0] == pytest.approx(exact, rel=0.05)
    assert visitors.distinct_visitors(stored, start=dt.date(2030, 1, 1)).first()[0] == 0


def test_earlier_results_stay_readable(spark, odd):
    first = jobs.active_visitors(spark, odd)
    jobs.active_visitors(spark, odd)
    assert first.count() > 0
    built = jobs.build_star_schema(spark, odd)
    jobs.build_star_schema(spark, odd)
    assert built.count() == 7
