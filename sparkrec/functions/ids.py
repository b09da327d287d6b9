"""Row ids derived from natural keys.

A stored row's id is a digest of its natural key, so rerunning a job over
the same input produces the same ids and replaces rows instead of adding
copies. The key values are serialised as a JSON array first, which keeps
distinct keys distinct whatever characters they hold.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def natural_key_id(*cols: Column | str) -> Column:
    """128-bit hex digest of the natural key ``cols``."""
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    return F.md5(F.to_json(F.array(*parts)))


def slot_id(base_id: Column, day: Column, hour: Column) -> Column:
    """Id of one weekly slot of a keyed row: the row's id, then day and hour.

    The digest is computed once per row and shared by its 168 slots."""
    return F.concat(base_id, F.lit("-"), day.cast("string"), F.lit("-"), hour.cast("string"))
