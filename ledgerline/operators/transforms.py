"""Row-wise transforms: projections, filters, casts, defaults and audit columns.

All of them build on the DataFrame API, so filters reach the Parquet scan
and projections prune columns.  They accept batch and streaming frames
alike, except where a docstring says otherwise.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import decimal_from_text, parse_iso_date, parse_utc_timestamp


def select_exprs(df: DataFrame, rules: Iterable[str]) -> DataFrame:
    """Project a list of ``expr AS name`` SQL rules; unlisted columns are dropped."""
    rules = list(rules)
    return df.selectExpr(*rules) if rules else df


def filter_expr(df: DataFrame, condition: str | Column | None = None) -> DataFrame:
    """Keep rows matching a SQL predicate; no predicate keeps every row."""
    if condition is None or (isinstance(condition, str) and not condition.strip()):
        return df
    return df.where(condition)


def filter_not_blank(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose column is null or the empty string; white space is kept."""
    return df.where(F.col(column).cast("string") != F.lit(""))


def drop_null_rows(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a null in any listed column, or in any column when none is listed.

    Floating NaN is not treated as null.
    """
    cols = list(subset) if subset else df.columns
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols], F.lit(True))
    return df.where(cond)


def require_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Keep rows where every listed column is non-null; an empty list keeps all."""
    required = list(required)
    if not required:
        return df
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required]))


def filter_allowed_values(df: DataFrame, allowed: Iterable, column: str = "event_type") -> DataFrame:
    """Keep rows whose value is one of the allowed values (exact match)."""
    return df.where(F.col(column).isin(list(allowed)))


# Defaults for the risk table's nullable measures and labels.
RISK_FILL_DEFAULTS = {
    "riskScore": 0,
    "transactionAmount": 0,
    "riskIndicator": "UNKNOWN",
    "merchantCategory": "OTHER",
}


def fill_nulls(df: DataFrame, fill_map: Mapping[str, object]) -> DataFrame:
    """Replace nulls by per-column defaults, skipping columns the table lacks.

    Defaults are cast to the column's type, so decimals stay decimals.
    """
    types = dict(df.dtypes)
    changes = {c: F.coalesce(F.col(c), F.lit(v).cast(types[c])) for c, v in fill_map.items() if c in types}
    return df.withColumns(changes) if changes else df


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop the listed columns that exist."""
    present = [c for c in columns if c in df.columns]
    return df.drop(*present) if present else df


# Source-file column names to the risk table's names: each canonical name
# with its aliases in priority order (the trigger file's snake_case names,
# then the account extract's names).  The first present alias wins.
RISK_COLUMN_ALIASES = {
    "customerLpid": ["customer_lpid", "account"],
    "custcardTokens": ["cust_card_tokens"],
    "riskScore": ["risk_score"],
    "riskTriggerDate": ["risk_trigger_date"],
    "riskIndicator": ["risk_indicator"],
    "transactionAmount": ["transaction_amount", "balance"],
    "transactionDate": ["transaction_date", "date"],
    "merchantCategory": ["merchant_category"],
    "createdAt": ["created_at"],
}


def normalize_columns(df: DataFrame, aliases: Mapping[str, list[str]] = RISK_COLUMN_ALIASES) -> DataFrame:
    """Rename the first present alias of each canonical name that is absent."""
    renames: dict[str, str] = {}
    taken = set(df.columns)
    for canonical, names in aliases.items():
        if canonical in taken:
            continue
        for name in names:
            if name in taken and name not in renames:
                renames[name] = canonical
                break
    return df.withColumnsRenamed(renames) if renames else df


def cast_timestamps(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Date-time text (space or ISO ``T``/``Z`` form, read as UTC) to timestamps.

    Columns that already hold timestamps are kept; absent columns are skipped;
    text that is not a date-time gives null.
    """
    types = dict(df.dtypes)
    changes = {}
    for c in columns:
        if c not in types:
            continue
        if types[c] == "string":
            changes[c] = parse_utc_timestamp(c)
        elif types[c] in ("date", "timestamp_ntz"):
            changes[c] = F.col(c).cast("timestamp")
        elif types[c] in ("int", "bigint", "double", "float") or types[c].startswith("decimal"):
            changes[c] = F.timestamp_seconds(F.col(c))
    return df.withColumns(changes) if changes else df


def cast_numeric(df: DataFrame, col_type_map: Mapping[str, str]) -> DataFrame:
    """Cast columns by a column to type map; invalid text gives null, absent columns are skipped.

    Decimal targets accept plain decimal text only (surrounding spaces
    ignored, rounded half up); integer targets go through a decimal so
    ``1.5`` truncates as a plain cast would.
    """
    types = dict(df.dtypes)
    changes = {}
    for c, target in col_type_map.items():
        if c not in types:
            continue
        t = target.lower().replace(" ", "")
        src = F.col(c)
        if t.startswith("decimal"):
            p, s = (int(x) for x in t[t.index("(") + 1:t.index(")")].split(","))
            changes[c] = decimal_from_text(src, p, s) if types[c] == "string" else src.try_cast(t)
        elif t in ("int", "integer", "bigint", "long", "smallint", "tinyint"):
            base = F.trim(src) if types[c] == "string" else src
            changes[c] = base.try_cast("decimal(38,10)").try_cast(t)
        else:
            changes[c] = (F.trim(src) if types[c] == "string" else src).try_cast(t)
    return df.withColumns(changes) if changes else df


# Types of the risk table after conforming the trigger file.
RISK_COLUMN_TYPES = {
    "riskScore": "decimal(10,2)",
    "transactionAmount": "decimal(15,2)",
}


def conform_risk_schema(df: DataFrame) -> DataFrame:
    """Cast the risk file's text to the risk table's types and upper-case the indicator.

    Scores and amounts become decimals (bad text gives null), the trigger
    time a UTC timestamp, the transaction date a date (``YYYY-MM-DD`` only);
    the indicator is upper-cased without trimming; ``createdAt`` stays text.
    """
    out = cast_numeric(df, RISK_COLUMN_TYPES)
    out = cast_timestamps(out, ["riskTriggerDate"])
    types = dict(out.dtypes)
    changes = {}
    if "transactionDate" in types and types["transactionDate"] == "string":
        changes["transactionDate"] = parse_iso_date("transactionDate")
    if "riskIndicator" in types:
        changes["riskIndicator"] = F.upper(F.col("riskIndicator"))
    return out.withColumns(changes) if changes else out


def add_audit_columns(df: DataFrame, logical_date: _dt.date, processed_at: _dt.datetime,
                      pipeline_version: str = "1.0.0") -> DataFrame:
    """Add ``batch_date``, ``processed_at`` and ``pipeline_version`` literals."""
    return df.withColumns({
        "batch_date": F.lit(logical_date).cast("date"),
        "processed_at": F.lit(processed_at).cast("timestamp"),
        "pipeline_version": F.lit(pipeline_version),
    })


def add_risk_audit_columns(df: DataFrame, process_date: _dt.date, processed_at: _dt.datetime,
                           pipeline_version: str = "1.0", data_quality: str = "VALIDATED") -> DataFrame:
    """Add the risk table's ``processedAt``, ``processDate``, ``pipelineVersion`` and ``dataQuality``."""
    return df.withColumns({
        "processedAt": F.lit(processed_at).cast("timestamp"),
        "processDate": F.lit(process_date).cast("date"),
        "pipelineVersion": F.lit(pipeline_version),
        "dataQuality": F.lit(data_quality),
    })


def add_timestamp(df: DataFrame, instant: _dt.datetime, column: str = "processed_at") -> DataFrame:
    """Add one UTC instant under a chosen name."""
    return df.withColumn(column, F.lit(instant).cast("timestamp"))


def repartition(df: DataFrame, num_partitions: int = 4, partition_type: str = "repartition",
                *keys: str) -> DataFrame:
    """Repartition (hash by keys when given) or coalesce to n partitions."""
    if partition_type == "coalesce":
        return df.coalesce(num_partitions)
    if partition_type != "repartition":
        raise ValueError(f"unknown partition type: {partition_type}")
    return df.repartition(num_partitions, *keys) if keys else df.repartition(num_partitions)


def cache_named(df: DataFrame, name: str, registry: dict[str, DataFrame]) -> DataFrame:
    """Cache the table and register it under a name for later joins."""
    cached = df.cache()
    registry[name] = cached
    return cached


def select_where(df: DataFrame, condition: Column, columns: Iterable[Column | str]) -> DataFrame:
    """Project ``columns`` of the rows where ``condition`` holds, evaluating each column once.

    A plain ``where`` after a projection is pushed below it by the
    optimizer, which then evaluates parse-heavy columns (JSON, variants)
    once in the filter and again in the projection.  Emitting the selected
    row from a generator keeps the filter above the projection: rows that
    fail produce an empty array and no output row.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return df.select(F.inline(F.array_compact(F.array(F.when(condition, F.struct(*cols))))))


def union_all(frames: Iterable[DataFrame], by_name: bool = True) -> DataFrame:
    """Bag union of several frames, by column name (default) or by position."""
    frames = list(frames)
    if not frames:
        raise ValueError("union_all needs at least one frame")
    op = (lambda a, b: a.unionByName(b)) if by_name else (lambda a, b: a.union(b))
    return reduce(op, frames)
