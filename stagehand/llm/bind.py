"""Name a value inside a column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it.

    Inside a higher-order function an expression is otherwise computed wherever it appears, for each
    element again.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))
