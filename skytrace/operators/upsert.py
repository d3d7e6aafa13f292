"""Incremental maintenance of a keyed latest-position table.

Merging a batch of new history rows into the table keeps, per aircraft,
whichever row ranks higher; new aircraft are inserted and none is deleted.
Because the merge is a maximum, it is idempotent (merging the same batch
twice changes nothing) and order-free (a late, older row never replaces a
newer one).  The work per merge is the table plus the batch, not the whole
history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from skytrace.operators.latest import latest_rows, positioned


def merge_latest(target: DataFrame, batch: DataFrame) -> DataFrame:
    """The table after merging ``batch``: the higher-ranked row per aircraft."""
    return latest_rows(target.unionByName(positioned(batch).select(*target.columns)))
