"""Latest-version merges: apply a feed of keyed replacements and deletions to a base table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_changes(changes: DataFrame, key: str, columns: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per key the change with the largest ``order`` tuple: ``key`` and ``columns``.

    Arrival order is irrelevant, and exact repeats of a change pick the same winner.
    """
    winners = changes.groupBy(key).agg(F.max_by(F.struct(*columns), F.struct(*order)).alias("__w"))
    return winners.select(key, "__w.*")


def latest_versions(
    base: DataFrame,
    changes: DataFrame,
    key: str,
    columns: Sequence[str],
    order: Sequence[str],
    kind: str,
    delete_kinds: Sequence[str],
    change_id: str,
) -> DataFrame:
    """The current version of every key after applying ``changes`` to ``base``.

    For each key the latest change wins. A winner whose ``kind`` is in
    ``delete_kinds`` removes the key; any other winner replaces every column
    in ``columns``, NULLs included, whether or not ``base`` holds the key.
    Keys without changes keep their base values; base rows with equal keys
    are exact copies and count once. ``change_id`` of the winner (NULL for
    unchanged keys) is returned alongside.

    Only the changes are sorted. The base is shuffled once, by key, to leave
    out changed keys against a hash table of those keys; its copies collapse
    in the same stage. Pass only the columns that are needed: the others are
    then never read.
    """
    winners = latest_changes(changes, key, [*columns, kind, change_id], order)
    changed = changes.select(key).distinct().hint("shuffle_hash")
    unchanged = base.select(key, *columns).join(changed, key, "left_anti").distinct()
    kept = winners.where(F.col(kind).isNull() | ~F.col(kind).isin(*delete_kinds)).select(key, *columns, change_id)
    return unchanged.withColumn(change_id, F.lit(None).cast(changes.schema[change_id].dataType)).unionByName(kept)
