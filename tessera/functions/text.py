"""Text column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_field(col: str | Column, index: int, sep_pattern: str = ":+") -> Column:
    """1-based field of a string split on a regex; NULL past the end or for NULL input.

    The default pattern splits on runs of ':' so ``'7::a'`` splits like ``'7:a'``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.try_element_at(F.split(c, sep_pattern), F.lit(index))
