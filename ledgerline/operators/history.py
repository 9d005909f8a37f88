"""Versioned dimensions (SCD type 2) and keyed upserts.

Each function returns the new table state as a DataFrame; the caller
writes it to a new location, since Parquet tables are not updated in place.

Two forms of the dimension update are offered:

* ``scd2_merge`` applies one day's arrivals to the current state, the daily
  incremental step;
* ``scd2_replay`` applies many days at once as a window over each key's
  arrivals (gaps and islands), which is what a backfill or rebuild needs:
  one shuffle instead of one join per day.

Both give the same versions for the same inputs.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.dedup import Order, dedup_ordered

OPEN_END = _dt.date(9999, 12, 31)


def _same(left: str, right: str, attrs: Sequence[str]) -> Column:
    """Null-safe equality of every attribute between two column prefixes."""
    return reduce(lambda a, b: a & b,
                  [F.col(f"{left}{a}").eqNullSafe(F.col(f"{right}{a}")) for a in attrs], F.lit(True))


def latest_per_key(df: DataFrame, keys: Sequence[str], orders: Sequence[Order]) -> DataFrame:
    """One arrival per key: the first under the given order."""
    return dedup_ordered(df, keys, orders)


def scd2_merge(current: DataFrame, incoming: DataFrame, business_key: str, attributes: Sequence[str],
               logical_date: _dt.date, effective_col: str = "effective_date", expiry_col: str = "expiry_date",
               current_col: str = "is_current", detect_changes: bool = True) -> DataFrame:
    """Apply one day's arrivals (one row per key) to a versioned dimension.

    A current version whose attributes changed is closed at the logical
    date and a new current version opens there, running to 9999-12-31.
    New keys open a version; unchanged arrivals change nothing (unless
    ``detect_changes`` is False, which versions every arrival); closed
    versions are never touched.

    The dimension is never shuffled as a whole: the day's arrivals are
    joined to the current versions (inner and anti joins, so Spark can hash
    the small arrival side), closed versions pass straight through, and
    only keys that arrived are rewritten.
    """
    day = F.lit(logical_date).cast("date")
    dim_cols = current.columns
    types = dict(current.dtypes)
    is_live = F.coalesce(F.col(current_col), F.lit(False))  # a version without the flag passes through as it is
    closed = current.where(~is_live)
    live = current.where(is_live)
    inc = incoming.select([F.col(business_key).alias("i_key")] + [F.col(a).alias(f"i_{a}") for a in attributes])
    inc_keys = inc.select("i_key")

    untouched = live.join(inc_keys, F.col(business_key) == F.col("i_key"), "left_anti")
    matched = live.select([F.col(c).alias(f"c_{c}") for c in dim_cols]) \
        .join(inc, F.col(f"c_{business_key}") == F.col("i_key"), "inner")
    changed = F.lit(True) if not detect_changes else ~_same("c_", "i_", attributes)

    def new_version(keep_other: bool):
        fields = []
        for c in dim_cols:
            if c == business_key:
                v = F.col("i_key")
            elif c in attributes:
                v = F.col(f"i_{c}")
            elif c == effective_col:
                v = day
            elif c == expiry_col:
                v = F.lit(OPEN_END)
            elif c == current_col:
                v = F.lit(True)
            else:
                v = F.col(f"c_{c}") if keep_other else F.lit(None)
            fields.append(v.cast(types[c]).alias(c))
        return F.struct(*fields)

    old = F.struct(*[
        (F.when(changed, day).otherwise(F.col(f"c_{c}")) if c == expiry_col else
         F.when(changed, F.lit(False)).otherwise(F.col(f"c_{c}")) if c == current_col else
         F.col(f"c_{c}")).cast(types[c]).alias(c) for c in dim_cols])
    versions = F.array_compact(F.array(old, F.when(changed, new_version(True))))
    rewritten = matched.select(F.explode(versions).alias("v")).select("v.*")
    fresh = (inc.join(matched.select(F.col(f"c_{business_key}").alias("m_key")), F.col("i_key") == F.col("m_key"),
                      "left_anti")
             .select(new_version(False).alias("v")).select("v.*"))
    return closed.unionByName(untouched).unionByName(rewritten).unionByName(fresh)


def scd2_replay(initial: DataFrame, arrivals: DataFrame, business_key: str, attributes: Sequence[str],
                arrival_date_col: str, initial_date: Column, effective_col: str = "effective_date",
                expiry_col: str = "expiry_date", current_col: str = "is_current",
                detect_changes: bool = True) -> DataFrame:
    """Build every version from an initial state and many days of arrivals.

    ``initial`` holds one current row per key; ``initial_date`` is its
    effective date expression.  ``arrivals`` holds at most one row per key
    and date.  Arrivals are applied in date order after the initial state;
    an arrival starts a version when its attributes differ from the version
    before it.  Each key's history is ordered in one window, so the work is
    one shuffle by key whatever the number of days.
    """
    init = initial.select(F.col(business_key), *[F.col(a) for a in attributes],
                          initial_date.cast("date").alias("__d"), F.lit(0).alias("__src"))
    arr = arrivals.select(F.col(business_key), *[F.col(a) for a in attributes],
                          F.col(arrival_date_col).cast("date").alias("__d"), F.lit(1).alias("__src"))
    seq = init.unionByName(arr)
    w = Window.partitionBy(business_key).orderBy("__src", "__d")
    prev = seq.select("*", *[F.lag(a).over(w).alias(f"p_{a}") for a in attributes],
                      F.lag("__src").over(w).alias("__psrc"))
    starts = F.col("__psrc").isNull() | (F.lit(True) if not detect_changes else ~_same("", "p_", attributes))
    versions = prev.where(starts).select(business_key, *attributes, "__d", "__src")
    w2 = Window.partitionBy(business_key).orderBy("__src", "__d")
    nxt = F.lead("__d").over(w2)
    return versions.select(
        F.col(business_key), *[F.col(a) for a in attributes],
        F.col("__d").alias(effective_col),
        F.coalesce(nxt, F.lit(OPEN_END)).alias(expiry_col),
        nxt.isNull().alias(current_col),
    )


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], update_cols: Sequence[str]) -> DataFrame:
    """Insert new keys and update only ``update_cols`` of existing keys.

    ``source`` must hold one row per key.  An incoming null overwrites (the
    presence of the source row decides, not the value).  Columns the source
    lacks are null on inserted rows, but a column to update must be there.

    The target is never shuffled as a whole: rows whose key is absent from
    the source pass through an anti join, matched rows are rewritten from
    an inner join, and new keys come from the source side alone.  Spark can
    hash the (usually small) source side for all three joins.
    """
    keys = list(keys)
    absent = [c for c in update_cols if c not in source.columns]
    if absent:
        raise ValueError(f"columns to update are missing from the source: {absent}")
    types = dict(target.dtypes)
    s = source.select([F.col(k) for k in keys] +
                      [F.col(c).alias(f"__s_{c}") for c in source.columns if c not in keys])
    untouched = target.join(s.select(*keys), on=keys, how="left_anti")
    matched = target.join(s, on=keys, how="inner")
    updated = matched.select([
        F.col(c) if c in keys else
        (F.col(f"__s_{c}") if c in update_cols else F.col(c)).cast(types[c]).alias(c)
        for c in target.columns])
    fresh = s.join(matched.select(*keys), on=keys, how="left_anti")
    inserted = fresh.select([
        F.col(c).cast(types[c]).alias(c) if c in keys else
        (F.col(f"__s_{c}") if c in source.columns else F.lit(None)).cast(types[c]).alias(c)
        for c in target.columns])
    return untouched.unionByName(updated).unionByName(inserted)
