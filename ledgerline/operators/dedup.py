"""Deduplication: whole-row, one-per-key, and first-per-key under an order.

``dedup_ordered`` keeps the first row of each key under an explicit order
as a grouped ``min_by``/``max_by`` over the whole row.  That aggregate is
combined map-side, so a key holding a large share of the rows (a hot
customer) is reduced in every task before the shuffle rather than sorted
inside one task as a ``row_number`` window would.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclasses.dataclass(frozen=True)
class Order:
    """One sort key: a column, its direction and where nulls go."""

    column: str
    descending: bool = False
    nulls_last: bool = True


def asc(column: str, nulls_last: bool = True) -> Order:
    return Order(column, False, nulls_last)


def desc(column: str, nulls_last: bool = True) -> Order:
    return Order(column, True, nulls_last)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct; nulls compare equal to nulls."""
    return df.distinct()


def dedup_by_key(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """One row per key; which row survives is not specified.  No keys means whole-row distinct."""
    if not keys:
        return df.distinct()
    return df.dropDuplicates(list(keys))


def _null_flag(order: Order, prefer_large: bool) -> Column:
    # Under max (prefer_large) a true flag wins; under min a false flag wins.
    c = F.col(order.column)
    non_null_wins = order.nulls_last
    if prefer_large:
        return c.isNotNull() if non_null_wins else c.isNull()
    return c.isNull() if non_null_wins else c.isNotNull()


def _rank_struct(orders: Sequence[Order], prefer_large: bool) -> Column:
    fields = []
    for i, o in enumerate(orders):
        fields.append(_null_flag(o, prefer_large).alias(f"n{i}"))
        fields.append(F.col(o.column).alias(f"v{i}"))
    return F.struct(*fields)


_NUMERIC = ("tinyint", "smallint", "int", "bigint", "float", "double")


def _flipped(df: DataFrame, name: str) -> Column | None:
    """An expression that sorts in the opposite direction of the column, if one exists."""
    kind = dict(df.dtypes)[name]
    c = F.col(name)
    if kind in _NUMERIC or kind.startswith("decimal"):
        return -c
    if kind == "date":
        return -F.unix_date(c)
    if kind in ("timestamp", "timestamp_ntz"):
        return -F.unix_micros(c)
    if kind == "boolean":
        return ~c
    return None


def _align_directions(df: DataFrame, orders: list[Order]) -> tuple[list[Order], dict[str, Column]]:
    """Rewrite minority-direction keys as flipped helper columns so all keys sort one way.

    Returns the new orders and the helper columns to add; no helpers when
    the directions already agree or a minority key (text) cannot be flipped.
    """
    down = [o for o in orders if o.descending]
    if not down or len(down) == len(orders):
        return orders, {}
    majority = len(down) * 2 >= len(orders)
    minority = [o for o in orders if o.descending != majority]
    helpers, new_orders = {}, []
    for i, o in enumerate(orders):
        if o.descending == majority:
            new_orders.append(o)
            continue
        flipped = _flipped(df, o.column)
        if flipped is None:
            return orders, {}
        name = f"__flip_{i}"
        helpers[name] = flipped
        new_orders.append(Order(name, majority, o.nulls_last))
    return (new_orders, helpers) if minority else (orders, {})


def dedup_ordered(df: DataFrame, keys: Sequence[str], orders: Iterable[Order]) -> DataFrame:
    """Keep the first row of each key under the given order.

    Null keys form one group.  Rows equal in every order column are
    interchangeable.  The survivor is found with a map-side combined
    ``min_by``/``max_by``.  Mixed directions are first aligned by flipping
    numeric, date, time and boolean keys; only a text key sorting against
    the others falls back to a ``row_number`` window.
    """
    orders = list(orders)
    if not orders:
        return dedup_by_key(df, keys)
    cols = df.columns
    orders, helpers = _align_directions(df, orders)
    if helpers:
        picked = dedup_ordered(df.withColumns(helpers), keys, orders)
        return picked.select(*cols)
    directions = {o.descending for o in orders}
    if len(directions) == 1:
        prefer_large = orders[0].descending
        rank = _rank_struct(orders, prefer_large)
        row = F.struct(*[F.col(c) for c in cols])
        pick = F.max_by(row, rank) if prefer_large else F.min_by(row, rank)
        keyed = [F.col(k).alias(f"__key_{i}") for i, k in enumerate(keys)]
        out = df.groupBy(*keyed).agg(pick.alias("__row"))
        return out.select("__row.*")
    sort_cols = []
    for o in orders:
        c = F.col(o.column)
        if o.descending:
            sort_cols.append(c.desc_nulls_last() if o.nulls_last else c.desc_nulls_first())
        else:
            sort_cols.append(c.asc_nulls_last() if o.nulls_last else c.asc_nulls_first())
    w = Window.partitionBy(*keys).orderBy(*sort_cols)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")
