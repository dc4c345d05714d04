"""Top-row-per-group selection using partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def top_row_agg(
    columns: Sequence[str],
    order_by: Sequence[str | Column],
    condition: Column | None = None,
) -> Column:
    """Aggregate to a struct of ``columns`` from each group's highest row by ``order_by``.

    Nulls rank lowest. ``condition`` filters the candidate rows; the result is null if none match.
    Each task shuffles one row per group, regardless of group size.
    """

    def apply_condition(value: Column) -> Column:
        return value if condition is None else F.when(condition, value)

    sort_key = apply_condition(F.struct(*order_by) if order_by else F.lit(0))
    if not set(columns) <= {expr for expr in order_by if isinstance(expr, str)}:
        return F.max_by(F.struct(*columns), sort_key)
    # The sort key already has every requested column. A single numeric key also avoids a sort.
    if len(order_by) == 1:
        (name,) = columns
        return F.when(
            F.count(sort_key) > 0,
            F.struct(F.max(apply_condition(F.col(name))).alias(name)),
        )
    max_key = F.max(sort_key)
    return F.when(
        max_key.isNotNull(), F.struct(*(max_key[name].alias(name) for name in columns))
    )
