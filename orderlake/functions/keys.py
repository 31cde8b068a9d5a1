"""Key expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_key(*parts: str | Column, separator: str = "-") -> Column:
    """Key parts joined with ``separator`` as text; NULL when any part is NULL.

    ``concat`` keeps the NULL (``concat_ws`` would skip it). Grouping on the
    parts themselves avoids separator collisions and is what the checks use;
    this form serves displays and exports that need one key column.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    pieces = []
    for i, c in enumerate(cols):
        if i:
            pieces.append(F.lit(separator))
        pieces.append(c.cast("string"))
    return F.concat(*pieces)
