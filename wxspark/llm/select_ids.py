"""Picking rows of a large table by a list of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Integer ids that are sent to every executor (8 MB); with more, both sides are shuffled.
BROADCAST_IDS = 1_000_000


def select_ids(rows: DataFrame, ids: DataFrame, column: str, how: str = "left_semi") -> DataFrame:
    """The rows whose ``column`` is in ``ids``, or with ``how="left_anti"`` the others, null ones included.

    ``ids`` has one integer column of that name. Long texts are not shuffled for a short list.
    """
    ids = ids.select(column).distinct().checkpoint()
    return rows.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, column, how)
