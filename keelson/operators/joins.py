"""Joins of rows to facts about their group."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from keelson.session import stored


def join_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """``rows`` with the columns of ``groups``, which has one row per combination of ``keys``.

    NULL keys match each other; ``how`` is ``inner``, ``left`` or ``left_semi``. ``groups`` is
    stored first. Were it still an aggregate over the same keys, Spark would reuse its
    partitioning for the join and leave all rows of a busy key to one task. Read from files,
    it gets a shuffle of its own, and adaptive execution splits busy keys over several tasks
    or, where ``groups`` is small, sends it to all tasks and leaves ``rows`` where they are.
    """
    return join_stored(rows, stored(groups, "groups"), keys, how)


def join_stored(rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """``join_groups`` for ``groups`` that are read from files already."""
    other = groups.withColumnsRenamed({key: f"_group_{key}" for key in keys})
    same = reduce(lambda a, b: a & b, (rows[key].eqNullSafe(other[f"_group_{key}"]) for key in keys))
    return rows.join(other, same, how).drop(*(f"_group_{key}" for key in keys))
