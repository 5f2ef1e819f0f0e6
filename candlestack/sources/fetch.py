"""Parallel paged download from a bar service that caps its answer size.

The download range of each symbol is cut beforehand into slices of at most
``limit`` bars (:func:`candlestack.operators.planning.plan_request_slices`),
so a slice of bars as long as planned needs one request; shorter bars need more.  The
slices are spread over ``parallelism`` partitions and each Python worker
calls the supplied ``fetch`` for its slices, one after the other; the
partition count bounds the number of requests in flight.  Slices that follow each
other in a pair go to one worker in that order, so that a service or a connection can
answer from what it has just read.

``fetch(symbol, interval, start_ms, end_ms, limit) -> (http_status, body)``
must be importable on executors and safe to call again: a lost task is
retried and its slices are requested anew.  Page ids are derived from the
request itself, so a retried request keeps its id.

A service refuses requests when it is busy, drops connections and cuts answers off.
Such a request is sent again after a pause that doubles each time.  One that stays
without a usable answer fails the job: a hole in the bars would go unnoticed, as
later downloads start at the last stored bar.
"""

from __future__ import annotations

import hashlib
import json
import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack import schemas as S
from candlestack.sources.pages import RECORD_WIDTH
from candlestack.sources.workspace import stored

Fetch = Callable[[str, str, int, int, int], tuple[int, str]]

_PAGE_COLUMNS = [
    "page_id", "symbol", "interval", "start_ms", "end_ms", "fetched_at", "http_status", "payload",
]
_PAGE_DDL = (
    "page_id bigint, symbol string, interval string, start_ms bigint, end_ms bigint, "
    "fetched_at timestamp, http_status int, payload string"
)


# Tries of one request, and the seconds before the second; each later pause is twice as long.
ATTEMPTS = 6
FIRST_PAUSE = 1.0
# Answers are handed on together, up to so many pages or characters.
PAGES_AT_ONCE = 10_000
CHARACTERS_AT_ONCE = 1 << 23


class RequestFailed(RuntimeError):
    """A request that got no usable answer, however often it was sent."""


def _open_times(status: int, body: str) -> list[int]:
    """Open times of an answer's bars; raises ValueError if it is no usable answer."""
    if status != 200:
        raise ValueError(f"HTTP status {status}")
    records = json.loads(body or "")
    if not isinstance(records, list):
        raise ValueError("the answer is no list of bars")
    times = [r[0] for r in records if type(r) is list and len(r) == RECORD_WIDTH and type(r[0]) is int]
    if len(times) < len(records):
        raise ValueError("the answer has a malformed bar")
    return times


def _answer(fetch: Fetch, request: tuple, attempts: int, pause: float) -> tuple[str, list[int]]:
    """Body and open times of the first usable answer."""
    for attempt in range(attempts):
        if attempt:
            time.sleep(pause * 2 ** (attempt - 1))
        try:
            status, body = fetch(*request)
            return body, _open_times(int(status), body)
        except (ValueError, OSError) as error:  # refused, cut off, or no connection
            last = error
    raise RequestFailed(f"no usable answer to {request} in {attempts} tries: {last}") from last


def _page_id(*request: str | int) -> int:
    digest = hashlib.blake2b(repr(request).encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big", signed=True)


def _call_each(fetch: Fetch, limit: int, attempts: int, pause: float):
    def answers(symbol: str, interval: str, start: int, end: int) -> Iterator[tuple]:
        while start <= end:
            body, times = _answer(fetch, (symbol, interval, start, end, limit), attempts, pause)
            fetched = datetime.now(timezone.utc)
            yield _page_id(symbol, interval, start, end), symbol, interval, start, end, fetched, 200, body
            # After a full answer, go on behind its last bar.
            following = max(times, default=end) + 1
            if len(times) < limit or following <= start:
                return
            start = following

    def table(pages: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(pages, columns=_PAGE_COLUMNS).astype({"http_status": "int32"})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pages, characters = [], 0
        for batch in batches:
            for symbol, interval, start, end in batch.itertuples(index=False, name=None):
                for page in answers(symbol, interval, int(start), int(end)):
                    pages.append(page)
                    characters += len(page[-1])
                    if len(pages) >= PAGES_AT_ONCE or characters >= CHARACTERS_AT_ONCE:
                        yield table(pages)
                        pages, characters = [], 0
        if pages:
            yield table(pages)

    return run


def fetch_pages(
    slices: DataFrame,
    fetch: Fetch,
    interval: str = S.DEFAULT_INTERVAL,
    limit: int = S.DEFAULT_PAGE_LIMIT,
    parallelism: int = 8,
    attempts: int = ATTEMPTS,
    first_pause: float = FIRST_PAUSE,
) -> DataFrame:
    """Fetches every request slice (columns symbol, slice_start_ms, slice_end_ms, and
    interval if the slices differ in it) and returns one page row per call,
    shaped like the stored page table.

    After a full answer the next call starts 1 ms past its last bar, until an answer
    is short or the slice is covered.  A request without a usable answer is repeated up to
    ``attempts`` times, then the job fails with :class:`RequestFailed`."""
    requests = slices.select(
        "symbol",
        F.col("interval") if "interval" in slices.columns else F.lit(interval).alias("interval"),
        F.col("slice_start_ms").alias("start_ms"),
        F.col("slice_end_ms").alias("end_ms"),
    )
    # Stored, as cutting them into ranges reads them twice.
    order = ("symbol", "interval", "start_ms")
    spread = stored(requests, "requests").repartitionByRange(parallelism, *order).sortWithinPartitions(*order)
    return spread.mapInPandas(_call_each(fetch, limit, attempts, first_pause), _PAGE_DDL)
