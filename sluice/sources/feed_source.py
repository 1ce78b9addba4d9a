"""Feed sources built on the Python Data Source API.

* ``sluice_feed``   fetches pages of a paged REST feed, one input partition per
  page, on the executors. The URL template holds ``{page}``; an access token
  is read from an environment variable of the executor, never from options.
  Each row has the shape of a saved response.
* ``sluice_sweeps`` steps through saved responses by polling sweep, one per micro-batch. A micro-batch
  holds only the sweep's number; Spark reads the responses themselves (``streaming.jobs.poll``).
* ``sluice_poll`` polls live feeds as a stream: the offset is the number of
  whole polling intervals since the epoch, and each micro-batch fetches every
  page of every configured feed once (one input partition per page). Sweeps
  missed while the query was behind are not fetched late: a feed cannot be
  asked for an old snapshot.

``fetch_pages`` runs a user-supplied fetch function over a table of page
requests with ``mapInArrow``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import sys
from typing import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition, SimpleDataSourceStreamReader

# Ship this module's code with the sources so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESPONSE_SCHEMA = (
    "response_id bigint, feed string, requested_page int, fetched_at timestamp, http_status int, body string"
)
SWEEP_SCHEMA = RESPONSE_SCHEMA + ", sweep int"
#: Requests that a task fetches before it hands their bodies on.
FETCHED_TOGETHER = 100


def response_id(feed: str, page: int, fetched_at: dt.datetime) -> int:
    digest = hashlib.blake2b(f"{feed}|{page}|{fetched_at.isoformat()}".encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big", signed=True)


def fetch_url(url: str, headers: dict, timeout: float = 30.0) -> tuple[int, str]:
    """GET ``url``; (status, body text). HTTP error statuses are returned, not raised."""
    import urllib.error
    import urllib.request

    req = urllib.request.Request(url, headers=headers)
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            return int(status), resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as e:
        return int(e.code), e.read().decode("utf-8", errors="replace")


def request_headers(options) -> dict[str, str]:
    """Headers of a feed's requests: one for each ``header.<name>`` option, and the token of the environment."""
    prefix = "header."
    headers = {name[len(prefix):]: value for name, value in options.items() if name.startswith(prefix)} or {"accept": "application/json"}
    token_env = options.get("token_env")
    if token_env and os.environ.get(token_env):
        headers[options.get("token_header", "Authorization")] = options.get("token_prefix", "Bearer ") + os.environ[token_env]
    return headers


def _pages(spec: str) -> range:
    first, _, last = str(spec).partition("-")
    return range(int(first), int(last or first) + 1)


class _Page(InputPartition):
    def __init__(self, pages: list[int]):
        self.pages = pages


class PagedFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        """One partition per page, or at most ``max_partitions`` to cap concurrent requests."""
        pages = list(_pages(self.options.get("pages", "1-5")))
        n = min(len(pages), int(self.options.get("max_partitions", len(pages)) or len(pages)))
        return [_Page(pages[i::n]) for i in range(n)]

    def read(self, partition: _Page) -> Iterator[tuple]:
        o = self.options
        headers = request_headers(o)
        feed = o.get("feed", "")
        for page in partition.pages:
            status, body = fetch_url(o["url"].replace("{page}", str(page)), headers, float(o.get("timeout", 30)))
            now = dt.datetime.now(dt.timezone.utc)
            yield (response_id(feed, page, now), feed, page, now, status, body)


class PagedFeedSource(DataSource):
    """``spark.read.format("sluice_feed").option("url", ...).option("pages", "1-5")``."""

    @classmethod
    def name(cls) -> str:
        return "sluice_feed"

    def schema(self) -> str:
        return RESPONSE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedFeedReader(self.options)


class SweepStreamReader(SimpleDataSourceStreamReader):
    """Moves on by one saved sweep per micro-batch.

    An offset holds the sweep and how many responses were saved up to it. If that number has grown since, pages of
    earlier sweeps were saved late, and a micro-batch of their own comes first. Responses without a time count as late.
    """

    def __init__(self, options: dict):
        self.saved = json.loads(options["saved"])

    def _until(self, sweep: int | None) -> int:
        return sum(n for one, n in self.saved if one is None or (sweep is not None and one <= sweep))

    def initialOffset(self) -> dict:
        return {"sweep": None, "responses": 0}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        sweep = start["sweep"]
        if self._until(sweep) == start["responses"]:
            sweep = min((one for one, _ in self.saved if one is not None and (sweep is None or one > sweep)), default=sweep)
        end = {"sweep": sweep, "responses": self._until(sweep)}
        return iter([] if end == start else self.readBetweenOffsets(start, end)), end

    def readBetweenOffsets(self, start: dict, end: dict) -> list[tuple]:
        return [(end["sweep"], start["sweep"] == end["sweep"])]


class SweepSource(DataSource):
    """``spark.readStream.format("sluice_sweeps").option("saved", json)``, with pairs of sweep and number of responses."""

    @classmethod
    def name(cls) -> str:
        return "sluice_sweeps"

    def schema(self) -> str:
        return "sweep int, late boolean"

    def simpleStreamReader(self, schema) -> SimpleDataSourceStreamReader:
        return SweepStreamReader(self.options)


class _PollPage(InputPartition):
    def __init__(self, sweep: int, feed: dict, page: int):
        self.sweep = sweep
        self.feed = feed
        self.page = page


class PollStreamReader(DataSourceStreamReader):
    """Options: ``feeds`` (JSON list of {feed, url, pages, token_env, ...}) and ``interval_seconds``."""

    def __init__(self, options: dict):
        self.options = options
        self.feeds = json.loads(options["feeds"])
        self.interval = float(options.get("interval_seconds", 6 * 3600))

    def _now_sweep(self) -> int:
        import time

        return int(time.time() // self.interval)

    def initialOffset(self) -> dict:
        return {"sweep": self._now_sweep() - 1}

    def latestOffset(self) -> dict:
        return {"sweep": self._now_sweep()}

    def partitions(self, start: dict, end: dict):
        sweep = int(end["sweep"])
        if sweep <= int(start["sweep"]):
            return []
        return [_PollPage(sweep, f, p) for f in self.feeds for p in _pages(f.get("pages", "1"))]

    def commit(self, end: dict) -> None:
        return None

    def read(self, partition: _PollPage) -> Iterator[tuple]:
        f = partition.feed
        status, body = fetch_url(f["url"].replace("{page}", str(partition.page)), request_headers(f))
        now = dt.datetime.now(dt.timezone.utc)
        yield (response_id(f["feed"], partition.page, now), f["feed"], partition.page, now, status, body, partition.sweep)


class PollSource(DataSource):
    """``spark.readStream.format("sluice_poll").option("feeds", json).option("interval_seconds", 21600)``."""

    @classmethod
    def name(cls) -> str:
        return "sluice_poll"

    def schema(self) -> str:
        return SWEEP_SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return PollStreamReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(PagedFeedSource)
    spark.dataSource.register(SweepSource)
    spark.dataSource.register(PollSource)


def fetch_pages(requests: DataFrame, fetch: Callable[[dict], tuple[int, str]], concurrency: int = 4) -> DataFrame:
    """Fetch every request row with ``fetch(row) -> (http_status, body)`` on the executors.

    ``requests`` needs ``feed`` and ``requested_page`` (plus whatever ``fetch``
    reads); the output has the saved-response shape, ``response_id`` taken
    from the request when present. Each task runs up to ``concurrency``
    fetches at a time, as fetching waits on the network, not the CPU. It holds
    the bodies of ``FETCHED_TOGETHER`` requests at most.
    """
    from concurrent.futures import ThreadPoolExecutor

    zone = requests.sparkSession.conf.get("spark.sql.session.timeZone")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, FETCHED_TOGETHER):
                    some = batch.slice(start, FETCHED_TOGETHER)
                    rows = _request_rows(some, zone)
                    yield _responses(some, rows, list(pool.map(fetch, rows)))

    return requests.mapInArrow(run, RESPONSE_SCHEMA)


def _request_rows(requests: pa.RecordBatch, zone: str) -> list[dict]:
    """Requests as a fetch function gets them, with times in the session's time zone."""
    pdf = requests.to_pandas()
    for name in pdf.select_dtypes("datetimetz"):
        pdf[name] = pdf[name].dt.tz_convert(zone).dt.tz_localize(None)
    return pdf.to_dict("records")


def _responses(requests: pa.RecordBatch, rows: list[dict], results: list[tuple[int, str]]) -> pa.RecordBatch:
    ids, times = [], []
    for row in rows:
        now = dt.datetime.now(dt.timezone.utc)
        rid = row.get("response_id")
        ids.append(response_id(row["feed"], int(row["requested_page"]), now) if rid is None or pd.isna(rid) else int(rid))
        times.append(now)
    fetched_at = pa.timestamp("us", tz="UTC")
    return pa.RecordBatch.from_pydict({
        "response_id": pa.array(ids, pa.int64()),
        "feed": pa.array([row["feed"] for row in rows], pa.string()),
        "requested_page": pa.array([int(row["requested_page"]) for row in rows], pa.int32()),
        "fetched_at": requests.column("fetched_at").cast(fetched_at) if "fetched_at" in requests.schema.names else pa.array(times, fetched_at),
        "http_status": pa.array([status for status, _ in results], pa.int32()),
        "body": pa.array([body for _, body in results], pa.string()),
    })


def replay_saved(row: dict) -> tuple[int, str]:
    """A fetch function serving the saved status and body carried by the request row."""
    return int(row["saved_status"]), row["saved_body"]
