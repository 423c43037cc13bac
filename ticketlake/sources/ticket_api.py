"""Connector for the remote ticket API.

Two reads, both spread over executors, and both giving one row per try in the
layout of ``listing_attempts`` and ``detail_attempts``:

* **Changed-id listing** - ``spark.read.format("ticket_listing")``. The driver
  only cuts the window into time slices; each slice is one input partition,
  paged with ``$skip``/``$top`` until an empty page.
* **Detail fetch** - ``mapInPandas`` over the distinct listed ids.

Every request has a timeout and a bounded number of tries. No failure stops the
job or hides: each try is a row, and ``sources.attempts`` decides what came of
it. Write the rows once and work on those, because a retried task, or a second
action on the same frame, asks the API again.

The access token is sent as the API's ``token`` parameter; requested URLs never
appear in errors or logs.
"""

from __future__ import annotations

import json
import random
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from ticketlake.operators.versions import valid_id
from ticketlake.session import ship_package
from ticketlake.sources.attempts import ANSWERED, MAX_TRIES, PASSING_REFUSALS

LISTING_DDL = ("request_id bigint, slice_start timestamp_ntz, slice_end timestamp_ntz, skip int, page_size int, "
               "attempt int, requested_at timestamp_ntz, http_status int, ids array<struct<id:bigint>>")
DETAIL_DDL = ("request_id bigint, ticket_id bigint, attempt int, requested_at timestamp_ntz, http_status int, "
              "payload string")
# A slice whose pages keep failing is left after so many in a row.
FAILED_PAGES_IN_A_ROW = 3


@dataclass(frozen=True)
class RetryPolicy:
    tries: int = MAX_TRIES
    backoff_s: float = 1.0
    max_backoff_s: float = 60.0

    def wait(self, attempt: int) -> float:
        return min(self.backoff_s * (2 ** (attempt - 1)), self.max_backoff_s)


class HttpTransport:
    """Plain HTTP with a timeout; the token is a request parameter.

    Both calls give (status, answer); the status is None if no usable answer came.
    """

    def __init__(self, base_url: str, token: str | None, timeout_s: float = 30.0):
        self.base_url, self.token, self.timeout_s = base_url, token, timeout_s

    def _get(self, params: dict) -> tuple[int | None, str | None]:
        token = {"token": self.token} if self.token else {}
        req = urllib.request.Request(f"{self.base_url}?{urllib.parse.urlencode(token | params)}")
        try:
            with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as e:
            return e.code, None
        except (OSError, ValueError):
            return None, None

    def list_page(self, start: datetime, end: datetime, skip: int, top: int) -> tuple[int | None, list | None]:
        flt = f"lastUpdate ge {start.isoformat()}Z and lastUpdate le {end.isoformat()}Z"
        status, body = self._get({"$filter": flt, "$select": "id", "$orderby": "id", "$skip": skip, "$top": top})
        if status != ANSWERED:
            return status, None
        try:
            return status, list(json.loads(body))
        except (TypeError, ValueError):
            return None, None

    def get_document(self, ticket_id: int) -> tuple[int | None, str | None]:
        return self._get({"id": ticket_id})


def _repeat(ask: Callable[[], tuple[int | None, object]], policy: RetryPolicy) -> Iterator[tuple]:
    """(request_id, attempt, requested_at, status, answer) of every try of one request."""
    for attempt in range(1, policy.tries + 1):
        at = datetime.now(timezone.utc).replace(tzinfo=None)
        status, answer = ask()
        # Microseconds since 1970 and twelve random bits: ids grow with time and hardly ever meet.
        micros = (at - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        yield (micros << 12) | random.getrandbits(12), attempt, at, status, answer
        if status is not None and status < 500 and status not in PASSING_REFUSALS:
            return
        if attempt < policy.tries:
            time.sleep(policy.wait(attempt))


# -- listing ---------------------------------------------------------------------------

@dataclass(frozen=True)
class SlicePartition(InputPartition):
    start: datetime
    end: datetime


def cut_slices(start: datetime, end: datetime, hours: int) -> list[tuple[datetime, datetime]]:
    """[start, end) cut into slices of ``hours``; each slice lists both ends
    included, ending one microsecond before the next slice."""
    out, s = [], start
    while s < end:
        e = min(s + timedelta(hours=hours), end)
        out.append((s, e - timedelta(microseconds=1)))
        s = e
    return out


def list_slice(transport, start: datetime, end: datetime, top: int, policy: RetryPolicy) -> Iterator[tuple]:
    """Every try at the pages of one slice, up to its empty page. A failed page
    doesn't end the slice, but several in a row do."""
    skip = failed = 0
    while failed < FAILED_PAGES_IN_A_ROW:
        status = page = None
        for request_id, attempt, at, status, page in _repeat(
                lambda: transport.list_page(start, end, skip, top), policy):
            ids = None if page is None else [(e.get("id"),) if isinstance(e, dict) else None for e in page]
            yield request_id, start, end, skip, top, attempt, at, status, ids
        if status == ANSWERED and not page:
            return
        failed = 0 if status == ANSWERED else failed + 1
        skip += top


class ListingReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        o = self.options
        bounds = cut_slices(datetime.fromisoformat(o["start"]), datetime.fromisoformat(o["end"]),
                            int(o.get("slice_hours", "6")))
        return [SlicePartition(s, e) for s, e in bounds]

    def read(self, partition: SlicePartition):
        o = self.options
        transport = HttpTransport(o["url"], o.get("token"), float(o.get("timeout_s", "30")))
        policy = RetryPolicy(int(o.get("tries", MAX_TRIES)), float(o.get("backoff_s", "1.0")))
        yield from list_slice(transport, partition.start, partition.end, int(o.get("page_size", "20")), policy)


class TicketListingSource(DataSource):
    """``spark.read.format("ticket_listing")``: tries at listing the ids changed in a window."""

    @classmethod
    def name(cls) -> str:
        return "ticket_listing"

    def schema(self) -> str:
        return LISTING_DDL

    def reader(self, schema) -> DataSourceReader:
        return ListingReader(dict(self.options))


def read_listing(spark: SparkSession, options: dict) -> DataFrame:
    """Register the source (idempotent) and read the listing."""
    ship_package(spark)
    spark.dataSource.register(TicketListingSource)
    return spark.read.format("ticket_listing").options(**options).load()


# -- detail fetch -----------------------------------------------------------------------

def fetch_documents(ids: DataFrame, make_transport: Callable[[], object], policy: RetryPolicy = RetryPolicy(),
                    partitions: int | None = None) -> DataFrame:
    """Every try at the document of every distinct valid ``id``.

    ``make_transport()`` is called once per task. ``partitions`` sets the number
    of tasks, and with it how many requests run at once.
    """
    ship_package(ids.sparkSession)
    distinct = ids.where(valid_id()).select("id").distinct()
    if partitions:
        distinct = distinct.repartition(partitions, "id")

    def fetch(batches):
        import pandas as pd

        transport = make_transport()
        for batch in batches:
            rows = [(request_id, ticket, attempt, at, status, body)
                    for ticket in map(int, batch["id"])
                    for request_id, attempt, at, status, body in _repeat(
                        lambda: transport.get_document(ticket), policy)]
            frame = pd.DataFrame(rows, columns=["request_id", "ticket_id", "attempt", "requested_at", "http_status",
                                                "payload"])
            yield frame.astype({"http_status": "Int32"})

    return distinct.mapInPandas(fetch, DETAIL_DDL)
