"""Send result rows to an HTTP endpoint from the executors.

Each row becomes one JSON request.  The JSON body is built JVM-side with
``to_json``; only the sending runs in Python, inside ``mapInPandas`` on the
executors, one Arrow batch at a time.  The rate limit is split across a
set number of sending tasks, failed requests are retried with exponential backoff, and the
result is one status row per input row.  Every request carries an
idempotency key (a digest of its body) so a retried task does not create
duplicates at a receiver that honours it.

Sending is a side effect: write the status frame once (``send_and_record``)
rather than running several actions on it.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sinks.files import JSON_EXACT

STATUS_SCHEMA = ("idempotency_key string, body string, status int, attempts int, "
                 "success boolean, error string")
SUCCESS_CODES = (200, 201, 202)

Transport = Callable[[str, str, Mapping[str, str], bytes, float], int]


def http_transport(url: str, method: str, headers: Mapping[str, str], body: bytes, timeout: float) -> int:
    """Send one request with the standard library; returns the HTTP status code."""
    req = urllib.request.Request(url, data=body, method=method, headers=dict(headers))
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status
    except urllib.error.HTTPError as exc:
        return exc.code


def _sender(url: str, method: str, headers: Mapping[str, str], transport: Transport | None,
            per_task_rate: float, max_retries: int, backoff: float, timeout: float,
            dry_run: bool, fail_fast: bool):
    send = transport or http_transport
    hdrs = {"Content-Type": "application/json", **dict(headers)}
    gap = 1.0 / per_task_rate if per_task_rate > 0 else 0.0

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = 0.0
        for batch in batches:
            statuses, attempts, oks, errors = [], [], [], []
            for key, body in zip(batch["idempotency_key"], batch["body"]):
                if dry_run:
                    statuses.append(None), attempts.append(0), oks.append(False), errors.append("dry run")
                    continue
                status, error, tries = None, None, 0
                while tries <= max_retries:
                    wait = last + gap - time.monotonic()
                    if wait > 0:
                        time.sleep(wait)
                    last = time.monotonic()
                    tries += 1
                    try:
                        status = send(url, method, {**hdrs, "Idempotency-Key": key},
                                      body.encode("utf-8"), timeout)
                        error = None
                    except Exception as exc:  # network errors are retried like 5xx
                        status, error = None, f"{type(exc).__name__}: {exc}"
                    if status in SUCCESS_CODES or (status is not None and 400 <= status < 500 and status != 429):
                        break
                    if tries <= max_retries:
                        time.sleep(backoff * (2 ** (tries - 1)))
                ok = status in SUCCESS_CODES
                if not ok and error is None:
                    error = f"HTTP {status}"
                if fail_fast and not ok:
                    raise RuntimeError(f"request {key} failed: {error}")
                statuses.append(status), attempts.append(tries), oks.append(ok), errors.append(error)
            yield pd.DataFrame({"idempotency_key": batch["idempotency_key"], "body": batch["body"],
                                "status": pd.array(statuses, dtype="Int32"),
                                "attempts": pd.array(attempts, dtype="Int32"),
                                "success": oks, "error": errors})

    return run


def send_rows(df: DataFrame, url: str, method: str = "POST", headers: Mapping[str, str] | None = None,
              transport: Transport | None = None, rate_per_second: float = 2000.0, max_retries: int = 3,
              backoff: float = 0.5, timeout: float = 10.0, dry_run: bool = False,
              fail_fast: bool = False, parallelism: int = 16) -> DataFrame:
    """One JSON request per row; returns ``STATUS_SCHEMA`` rows (lazy: sending happens on write).

    ``parallelism`` sets the number of sending tasks, however many partitions
    the rows come in; the rate limit is the total over all of them, so the
    cluster should run that many tasks at once.
    """
    bodies = df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                                 JSON_EXACT).alias("body"))
    bodies = bodies.select(F.sha2("body", 256).alias("idempotency_key"), "body")
    bodies = bodies.repartition(parallelism)
    fn = _sender(url, method, headers or {}, transport, rate_per_second / parallelism,
                 max_retries, backoff, timeout, dry_run, fail_fast)
    return bodies.mapInPandas(fn, STATUS_SCHEMA)


def send_and_record(df: DataFrame, status_path: str, **kwargs) -> DataFrame:
    """Send every row once and store the statuses; returns the stored status table."""
    send_rows(df, **kwargs).write.mode("overwrite").parquet(status_path)
    return df.sparkSession.read.parquet(status_path)
