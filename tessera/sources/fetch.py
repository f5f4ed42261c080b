"""Distributed fetching of remote resources, one call per row.

The URLs to call are a DataFrame: deduplicate them first, then
``fetch_payloads`` calls the service from executor tasks, a batch of rows
at a time, with a timeout and bounded retries, and lands every answer
(status, body, error) as data. Nothing is fetched on the driver and no
call happens inside a row-at-a-time UDF of a larger query.

Spark may run a task more than once, so a fetch happens at least once:
store the landed responses before anything joins them.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

# (url) -> (http_status, body); raise on transport failure.
Fetcher = Callable[[str], tuple[int, str]]

RESPONSE_FIELDS = "http_status int, body string, error string, attempts int, fetched_at timestamp"


def http_get_fetcher(timeout_s: float = 10.0, headers: dict[str, str] | None = None) -> Fetcher:
    """A fetcher that performs an HTTP GET with the standard library."""
    import urllib.error
    import urllib.request

    def fetch(url: str) -> tuple[int, str]:
        req = urllib.request.Request(url, headers=headers or {})
        try:
            with urllib.request.urlopen(req, timeout=timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")

    return fetch


def fetch_payloads(df: DataFrame, url_col: str, fetch: Fetcher, keep: list[str] | None = None,
                   max_attempts: int = 3, retry_statuses: tuple[int, ...] = (429, 500, 502, 503, 504),
                   backoff_s: float = 0.0) -> DataFrame:
    """Calls ``fetch`` once per row of ``df`` and lands the response.

    Output: the kept columns, the URL, ``http_status``, ``body``, ``error``
    (the exception text when every attempt failed), ``attempts`` and
    ``fetched_at``. Concurrency is bounded by the number of partitions of
    ``df``; repartition it to control the load on the service.
    """
    keep = list(keep or [])
    cols = keep + [url_col] if url_col not in keep else keep
    out_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                           for f in df.select(*cols).schema.fields) + ", " + RESPONSE_FIELDS

    def call(url: str) -> tuple[int | None, str | None, str | None, int]:
        status, body, error = None, None, None
        attempt = 0
        while attempt < max_attempts:
            attempt += 1
            try:
                status, body = fetch(url)
                error = None
                if status not in retry_statuses:
                    break
            except Exception as exc:  # the service failing is data, not a task failure
                status, body, error = None, None, f"{type(exc).__name__}: {exc}"
            if backoff_s:
                time.sleep(backoff_s * attempt)
        return status, body, error, attempt

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            results = [call(u) if u is not None else (None, None, "no url", 0) for u in pdf[url_col]]
            out = pdf[cols].copy()
            out["http_status"] = pd.array([r[0] for r in results], dtype="Int32")
            out["body"] = [r[1] for r in results]
            out["error"] = [r[2] for r in results]
            out["attempts"] = pd.array([r[3] for r in results], dtype="Int32")
            out["fetched_at"] = pd.Timestamp.now(tz="UTC")
            yield out

    return df.select(*cols).mapInPandas(run, out_schema)
