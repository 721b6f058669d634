"""What follows what: page flow, the ordered funnel, and paths of visitors to an order.

Each report needs the rows of a group in order.  None of them sorts a large
group in one task: crawler sessions and automated visitors are split by time,
the parts are summarised apart, and the summaries are joined in order.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions import classify, dates
from funnelkit.functions.numeric import pct, round_ratio
from funnelkit.functions.ranking import ROW_LIMIT, next_within_groups
from funnelkit.operators.dimensions import FUNNEL_STAGES
from funnelkit.operators.hub import SESSION_ID

EXIT = "exit"
STAGES = len(FUNNEL_STAGES)


def hit_order() -> Column:
    """Order of hits in a session: time with nulls last, then id and URL with nulls first."""
    return F.struct(
        F.col("created_at").isNull().alias("untimed"),
        F.col("created_at").alias("time"),
        F.col("website_pageview_id").alias("id"),
        F.col("pageview_url").alias("url"),
    )


def page_transitions(pageviews: DataFrame, row_limit: int = ROW_LIMIT) -> DataFrame:
    """How often a page type is followed by each other one, or by the end of the session."""
    columns = ("website_pageview_id", "created_at", SESSION_ID, "pageview_url")
    hits = pageviews.where(F.col(SESSION_ID).isNotNull()).select(*columns).distinct()
    typed = hits.select(
        SESSION_ID,
        hit_order().alias("place"),
        dates.second_number("created_at").alias("second"),
        classify.page_type("pageview_url").alias("page_type"),
    )
    followed = next_within_groups(
        typed, SESSION_ID, "place", "page_type", "next_page_type", F.col("second"), row_limit
    )
    pairs = followed.groupBy("page_type", F.coalesce("next_page_type", F.lit(EXIT)).alias("next_page_type")).agg(
        F.count(F.lit(1)).alias("transitions")
    )
    totals = pairs.groupBy("page_type").agg(F.sum("transitions").alias("all_rows"))
    return pairs.join(totals, "page_type").select(
        "page_type", "next_page_type", "transitions", pct("transitions", "all_rows").alias("pct_of_page")
    )


def _stage_number() -> Column:
    """Position of a hit's page type among the funnel stages after the entry, from 1; null for other pages."""
    page = classify.page_type("pageview_url")
    number = F.when(page == FUNNEL_STAGES[1][2], 1)
    for i in range(2, STAGES):
        number = number.when(page == FUNNEL_STAGES[i][2], i)
    return number


def _continue_from_each_stage(hits: Column) -> Column:
    """For each number of stages passed before these ordered hits, the times at which later ones are passed.

    This is the state machine of the funnel run from all its states at once.
    Such tables of consecutive parts of a session can be joined one after
    another, which gives the same as one run over all hits.
    """
    none = F.array(*(F.array().cast("array<timestamp_ntz>") for _ in range(1, STAGES)))
    return F.aggregate(
        hits,
        none,
        lambda passed, hit: F.transform(
            passed,
            lambda times, before: F.when(
                hit["stage"] == before + F.size(times) + 1, F.concat(times, F.array(hit["place"]["time"]))
            ).otherwise(times),
        ),
    )


def session_stage_times(pageviews: DataFrame) -> DataFrame:
    """Per session the time of its first hit and the times at which it passed the later stages in order.

    Hits of one second are brought together first and summarised; a session
    is then joined from its seconds, so that no task holds all hits of a crawler.
    """
    hits = pageviews.where(F.col(SESSION_ID).isNotNull() & F.col("created_at").isNotNull())
    stage = _stage_number()
    seconds = hits.groupBy(SESSION_ID, dates.second_number("created_at").alias("second")).agg(
        F.min("created_at").alias("first"),
        F.collect_set(F.when(stage.isNotNull(), F.struct(hit_order().alias("place"), stage.alias("stage")))).alias("hits"),
    )
    parts = seconds.select(
        SESSION_ID,
        "first",
        F.when(F.size("hits") > 0, F.struct("second", _continue_from_each_stage(F.array_sort("hits")).alias("passes"))).alias(
            "part"
        ),
    )
    sessions = parts.groupBy(SESSION_ID).agg(
        F.min("first").alias("first"), F.array_sort(F.collect_list("part")).alias("parts")
    )
    joined = F.aggregate(
        "parts",
        F.array().cast("array<timestamp_ntz>"),
        lambda times, part: F.when(F.size(times) == STAGES - 1, times).otherwise(
            F.concat(times, F.coalesce(F.get(part["passes"], F.size(times)), F.array().cast("array<timestamp_ntz>")))
        ),
    )
    return sessions.select(SESSION_ID, "first", joined.alias("times"))


def ordered_funnel(rollup: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Sessions that pass the funnel's stages one after another, and the mean time of each step."""
    passed = rollup.select(SESSION_ID).join(session_stage_times(pageviews), SESSION_ID, "left")
    times = F.concat(F.array("first"), F.coalesce("times", F.array().cast("array<timestamp_ntz>")))
    passed = passed.select(times.alias("times"))
    figures = [F.count(F.lit(1)).alias("n0")]
    for i in range(1, STAGES):
        before, now = F.get("times", F.lit(i - 1)), F.get("times", F.lit(i))
        figures += [F.count(now).alias(f"n{i}"), F.sum(_microseconds(now) - _microseconds(before)).alias(f"t{i}")]
    totals = passed.agg(*figures)
    rows = []
    for i, (order, name, _) in enumerate(FUNNEL_STAGES):
        n = F.col(f"n{i}")
        rate = pct(n, F.col(f"n{i - 1}")) if i else F.lit(None).cast("double")
        mean = round_ratio(F.col(f"t{i}"), n.cast("decimal(38,0)") * 1_000_000) if i else F.lit(None).cast("double")
        rows.append(
            F.struct(
                F.lit(order).cast("int").alias("stage_order"), F.lit(name).alias("stage_name"), n.alias("stage_sessions"),
                rate.alias("step_rate"), mean.alias("avg_step_seconds"),
            )
        )
    return totals.select(F.inline(F.array(*rows)))


def _microseconds(time: Column) -> Column:
    """Microseconds since 1970 by the clock on the wall."""
    within = (F.extract(F.lit("SECOND"), time) * 1_000_000).cast("bigint") % 1_000_000
    return dates.second_number(time) * 1_000_000 + within


# --- attribution -----------------------------------------------------------------

START, ORDER, NONE = "start", "order", "none"


def journey_moves(rollup: DataFrame, row_limit: int = ROW_LIMIT) -> DataFrame:
    """(state, next_state, moves) over the journeys of all visitors.

    A journey runs through the channels of a visitor's sessions.  It ends at a
    session with an order, after which the next session starts another, or at
    the visitor's last session.
    """
    place = F.struct(F.col("created_at").isNull().alias("untimed"), "created_at", SESSION_ID)
    visits = rollup.where(F.col("user_id").isNotNull()).select(
        "user_id",
        place.alias("place"),
        dates.second_number("created_at").alias("second"),
        F.struct("traffic_source_type", (F.col("orders") > 0).alias("ordered")).alias("visit"),
    )
    followed = next_within_groups(visits, "user_id", "place", "visit", "next_visit", F.col("second"), row_limit)
    source, then = F.col("visit.traffic_source_type"), F.col("next_visit.traffic_source_type")
    to = F.when(F.col("visit.ordered"), ORDER).otherwise(F.coalesce(then, F.lit(NONE)))
    onward = F.struct(source.alias("state"), to.alias("next_state"))
    again = F.when(F.col("visit.ordered") & then.isNotNull(), F.struct(F.lit(START).alias("state"), then.alias("next_state")))
    moves = followed.select(F.explode(F.array(onward, again)).alias("move")).where(F.col("move").isNotNull()).select("move.*")
    first = visits.groupBy("user_id").agg(F.min_by("visit", "place").alias("visit"))
    moves = moves.union(first.select(F.lit(START), source))
    return moves.groupBy("state", "next_state").agg(F.count(F.lit(1)).alias("moves"))


def order_probability(moves: dict[tuple[str, str], int], without: str | None = None) -> float:
    """Chance that a journey from the start reaches an order; moves into ``without`` lead to none."""
    states = sorted({a for a, _ in moves})
    if START not in states:
        return 0.0
    at = {s: i for i, s in enumerate(states)}
    step, direct = np.zeros((len(states), len(states))), np.zeros(len(states))
    for (a, b), n in moves.items():
        share = n / sum(m for (x, _), m in moves.items() if x == a)
        if b == ORDER:
            direct[at[a]] += share
        elif b in at and b != without:
            step[at[a], at[b]] += share
    # States from which no journey ends have no share of orders; least squares leaves them at zero.
    return float(np.linalg.lstsq(np.eye(len(states)) - step, direct, rcond=None)[0][at[START]])


def multi_touch_attribution(rollup: DataFrame, row_limit: int = ROW_LIMIT) -> DataFrame:
    """Orders credited to each channel by the share that would be lost without it.

    Only the counts of moves between the six channels reach the driver.
    """
    # Few rows at most: eight states, and the channels.
    moves = {(r["state"], r["next_state"]): r["moves"] for r in journey_moves(rollup, row_limit).collect()}
    base = order_probability(moves)
    channels = sorted({a for a, _ in moves} - {START})
    effect = {c: 1 - order_probability(moves, without=c) / base if base else 0.0 for c in channels}
    total = sum(effect.values())
    effects = F.create_map(*(F.lit(x) for c, e in effect.items() for x in (c, e))) if effect else F.create_map()
    found = rollup.where(F.col("user_id").isNotNull()).groupBy("traffic_source_type").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("orders").alias("last_touch_orders")
    )
    all_orders = F.sum("last_touch_orders").over(Window.partitionBy(F.lit(0)))
    removal = F.element_at(effects, F.col("traffic_source_type")).cast("double") if effect else F.lit(0.0)
    credited = all_orders * removal / F.lit(total) if total else F.lit(0.0)
    return found.select(
        "traffic_source_type", "sessions", "last_touch_orders", removal.alias("removal_effect"),
        credited.cast("double").alias("attributed_orders"),
    )
