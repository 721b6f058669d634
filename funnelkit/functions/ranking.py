"""Row numbers within groups that stay balanced when one group is huge.

``row_number() OVER (PARTITION BY key ORDER BY ...)`` sends every row of a key
to one task.  Clickstreams have such keys: a crawler session can hold a tenth
of all pageviews, and one task would then sort a tenth of the table alone.

``number_within_groups`` splits the keys of more than ``row_limit`` rows by a
value of the row itself, a coarse step of the sort order such as the second of
a time.  Rows are numbered within (key, step), and the number of rows in the
key's earlier steps is added.  Every part depends on row values alone, so it
does not matter how Spark deals the rows to partitions or repeats a task.
Keys of fewer rows take the plain window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one key that a task may number alone.
ROW_LIMIT = 1_000_000

_HOT_KEY = "__fk_hot_key"
_STEP = "__fk_step"
_STEP_KEY = "__fk_step_key"
_BEFORE = "__fk_before"


def hot_keys(df: DataFrame, key: str, row_limit: int = ROW_LIMIT) -> DataFrame:
    """Keys of more than ``row_limit`` rows, counted with a map-side partial step."""
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("__fk_n"))
    return sizes.where(F.col("__fk_n") > row_limit).select(F.col(key).alias(_HOT_KEY))


def number_within_groups(
    df: DataFrame,
    key: str,
    order: list[Column],
    name: str,
    step: Column,
    row_limit: int = ROW_LIMIT,
) -> DataFrame:
    """Add ``name`` = 1-based position of each row within its ``key`` group.

    ``order`` gives the sort order inside a group, with explicit null
    placement (for example ``F.asc_nulls_last("created_at")``).  ``step`` must
    not decrease along that order, with nulls last.  Null keys form one group,
    like ``PARTITION BY`` does.
    """
    # At most one key per row_limit rows: 16 MB of keys for 10**12 rows.
    hot = F.broadcast(hot_keys(df, key, row_limit))
    is_hot = df[key].eqNullSafe(F.col(_HOT_KEY))
    ordinary = df.join(hot, is_hot, "left_anti")
    numbered = ordinary.withColumn(
        name, F.row_number().over(Window.partitionBy(key).orderBy(*order)).cast("int")
    )
    heavy = df.join(hot, is_hot, "left_semi").withColumn(_STEP, step)
    steps = heavy.groupBy(F.col(key).alias(_HOT_KEY), F.col(_STEP).alias(_STEP_KEY)).count()
    earlier = (
        Window.partitionBy(_HOT_KEY)
        .orderBy(F.asc_nulls_last(_STEP_KEY))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    before = steps.select(
        _HOT_KEY, _STEP_KEY, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(_BEFORE)
    )
    within = F.row_number().over(Window.partitionBy(key, _STEP).orderBy(*order))
    ranked = (
        heavy.withColumn(name, within)
        .join(before, F.col(key).eqNullSafe(F.col(_HOT_KEY)) & F.col(_STEP).eqNullSafe(F.col(_STEP_KEY)))
        .withColumn(name, (F.col(name) + F.col(_BEFORE)).cast("int"))
        .drop(_HOT_KEY, _STEP, _STEP_KEY, _BEFORE)
    )
    return numbered.unionByName(ranked)


def next_within_groups(
    df: DataFrame, key: str, place: str, value: str, name: str, step: Column, row_limit: int = ROW_LIMIT
) -> DataFrame:
    """Add ``name`` = the ``value`` of the next row in the same ``key`` group; null on the last row.

    ``place`` is a column that orders the group, such as a struct; ``value``
    must not be null.  Groups of more than ``row_limit`` rows are split by
    ``step``, as in ``number_within_groups``: the last row of a step is
    followed by the first row of the group's next step.
    """
    hot = F.broadcast(hot_keys(df, key, row_limit))
    is_hot = df[key].eqNullSafe(F.col(_HOT_KEY))
    follows = F.lead(value)
    plain = df.join(hot, is_hot, "left_anti").withColumn(name, follows.over(Window.partitionBy(key).orderBy(place)))
    heavy = df.join(hot, is_hot, "left_semi").withColumn(_STEP, step)
    firsts = heavy.groupBy(F.col(key).alias(_HOT_KEY), F.col(_STEP).alias(_STEP_KEY)).agg(
        F.min_by(value, place).alias(_BEFORE)
    )
    later = Window.partitionBy(_HOT_KEY).orderBy(F.asc_nulls_last(_STEP_KEY))
    firsts = firsts.withColumn(_BEFORE, F.lead(_BEFORE).over(later))
    split = (
        heavy.withColumn(name, follows.over(Window.partitionBy(key, _STEP).orderBy(place)))
        .join(firsts, F.col(key).eqNullSafe(F.col(_HOT_KEY)) & F.col(_STEP).eqNullSafe(F.col(_STEP_KEY)))
        .withColumn(name, F.coalesce(name, _BEFORE))
        .drop(_HOT_KEY, _STEP, _STEP_KEY, _BEFORE)
    )
    return plain.unionByName(split)
