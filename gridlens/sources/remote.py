"""A partitioned Spark source over the remote paged service.

``spark.read.format("outage_pages_api")`` reads one dataset ('facility',
'generator' or 'us').  The Spark driver asks for the first page only to learn the
announced total, then plans one input partition per page; executors fetch their
pages in parallel.  Records come back as text, JSON numbers with their literal
text.  There is no row cap, and a page that fails after its retries, answers with
another total or holds fewer records than it should fails the read, so rows are
never lost silently.

Fetching is pluggable: the ``fetcher`` option names a ``module:function`` taking
``(options, params)`` and returning the response body as text.  Two are provided:
``fetch_http`` (GET against the ``url`` option, with ``api_key``) and
``fetch_from_folder`` (replays saved records from ``<folder>/<dataset>.json``).

Usage::

    spark.dataSource.register(OutagePagesSource)
    df = (spark.read.format("outage_pages_api")
          .option("dataset", "us").option("start", "2025-11-01")
          .option("fetcher", "gridlens.sources.remote:fetch_http")
          .option("url", "https://...").option("api_key", "...")
          .load())

``spark.readStream`` with the same format and options follows the dataset day by day: each
micro-batch takes the days that the service has reached since the last one, and the last day taken is
the offset that Spark saves. Days are taken once, so a record that comes later for a day
already taken is not seen; ``settle_days`` leaves that many of the newest days for later.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from gridlens.schemas import RECORD_FIELDS

# Per-request page length, attempts per page and pause between them.
DEFAULT_PAGE_LENGTH = 5000
DEFAULT_ATTEMPTS = 3
DEFAULT_RETRY_SECONDS = 5.0
DEFAULT_TIMEOUT_SECONDS = 120.0

RECORDS_SCHEMA = StructType(
    [StructField("request_offset", LongType()), StructField("record_index", IntegerType())]
    + [StructField(f, StringType()) for f in RECORD_FIELDS]
)


class FatalFetchError(RuntimeError):
    """A response that retrying cannot fix (for example, a rejected key)."""


def _text(value):
    if value is None:
        return None
    return value if isinstance(value, str) else json.dumps(value)


def parse_body(body: str) -> dict:
    """Decode a response body keeping every JSON number as its literal text."""
    return json.loads(body, parse_float=str, parse_int=str)


def fetch_http(options: dict, params: dict) -> str:
    """GET one page from the ``url`` option; HTTP 401 and 403 are fatal."""
    query = dict(params)
    if options.get("api_key"):
        query["api_key"] = options["api_key"]
    url = options["url"] + "?" + urllib.parse.urlencode(query, doseq=True)
    timeout = float(options.get("timeout", DEFAULT_TIMEOUT_SECONDS))
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        if err.code in (401, 403):
            raise FatalFetchError(f"request rejected with status {err.code}") from err
        raise


def fetch_from_folder(options: dict, params: dict) -> str:
    """Serve pages from saved records (``<folder>/<dataset>.json``, a JSON list),
    in the envelope the service uses; for replaying a capture without the network."""
    with open(f"{options['folder']}/{options['dataset']}.json", encoding="utf-8") as fh:
        records = json.load(fh, parse_float=str, parse_int=str)
    start, end = params.get("start"), params.get("end")
    if start:
        records = [r for r in records if r.get("period") is not None and str(r["period"]) >= start]
    if end:
        records = [r for r in records if r.get("period") is not None and str(r["period"]) <= end]
    offset, length = int(params["offset"]), int(params["length"])
    page = records[offset:offset + length]
    return json.dumps({"response": {"total": str(len(records)), "data": page}})


def _load(spec: str):
    module, _, attr = spec.partition(":")
    return getattr(importlib.import_module(module), attr)


def _params(options: dict, offset: int, length: int) -> dict:
    params = {"offset": offset, "length": length, "frequency": "daily",
              "data[]": ["capacity", "outage", "percentOutage"]}
    # Ask for the full key order so that parallel pages tile the result.
    order = ["period", "facility", "generator"] if options["dataset"] == "generator" else \
        ["period", "facility"] if options["dataset"] == "facility" else ["period"]
    for i, col in enumerate(order):
        params[f"sort[{i}][column]"] = col
        params[f"sort[{i}][direction]"] = "asc"
    for bound in ("start", "end"):
        if options.get(bound):
            params[bound] = options[bound]
    return params


def fetch_page(options: dict, offset: int, length: int) -> dict:
    """One page, with retries; returns the decoded body."""
    fetch = _load(options.get("fetcher", "gridlens.sources.remote:fetch_http"))
    attempts = int(options.get("attempts", DEFAULT_ATTEMPTS))
    pause = float(options.get("retry_seconds", DEFAULT_RETRY_SECONDS))
    last = None
    for attempt in range(attempts):
        try:
            body = parse_body(fetch(options, _params(options, offset, length)))
            if not isinstance(body.get("response"), dict) or not isinstance(body["response"].get("data"), list):
                raise ValueError("response has no record list")
            return body
        except FatalFetchError:
            raise
        except Exception as err:
            last = err
            if attempt + 1 < attempts:
                time.sleep(pause)
    raise RuntimeError(f"page at offset {offset} failed after {attempts} attempts: {last}")


@dataclass
class PagePartition(InputPartition):
    offset: int
    expected: int
    total: int


class OutagePagesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.length = int(self.options.get("page_length", DEFAULT_PAGE_LENGTH))

    def partitions(self):
        first = fetch_page(self.options, 0, self.length)
        total = int(first["response"]["total"])
        return [PagePartition(offset, min(self.length, total - offset), total)
                for offset in range(0, total, self.length)] or [PagePartition(0, 0, 0)]

    def read(self, partition: PagePartition):
        if partition.expected == 0:
            return
        body = fetch_page(self.options, partition.offset, self.length)
        total = int(body["response"]["total"])
        records = body["response"]["data"]
        if total != partition.total:
            raise RuntimeError(f"total changed during the read: {partition.total} then {total}")
        if len(records) != partition.expected:
            raise RuntimeError(f"page at offset {partition.offset} holds {len(records)} records, "
                               f"expected {partition.expected}")
        keep_generator = self.options["dataset"] == "generator"
        for i, rec in enumerate(records):
            values = [_text(rec.get(f)) if (f != "generator" or keep_generator) else None
                      for f in RECORD_FIELDS]
            yield (partition.offset, i, *values)


@dataclass
class DaysPartition(InputPartition):
    """One page of the records of some days."""

    days: dict
    page: PagePartition


def _day_after(day: str, days: int = 1) -> str:
    return (dt.date.fromisoformat(day) + dt.timedelta(days=days)).isoformat()


class OutagePagesStreamReader(DataSourceStreamReader):
    """Offsets are ``{"taken_to": day}``: every day up to it has been read ("" before the first)."""

    def __init__(self, options: dict):
        self.options = dict(options)

    def initialOffset(self):
        start = self.options.get("start")
        return {"taken_to": _day_after(start, -1) if start else ""}

    def latestOffset(self):
        total = int(fetch_page(self.options, 0, 1)["response"]["total"])
        first = self.initialOffset()
        if total == 0:
            return first
        newest = fetch_page(self.options, total - 1, 1)["response"]["data"][0]["period"]  # pages are in order of period
        return max(first, {"taken_to": _day_after(newest, -int(self.options.get("settle_days", 0)))}, key=lambda o: o["taken_to"])

    def partitions(self, start: dict, end: dict):
        if start["taken_to"] >= end["taken_to"]:
            return []
        days = {"end": end["taken_to"]}
        if start["taken_to"]:
            days["start"] = _day_after(start["taken_to"])
        return [DaysPartition(days, page) for page in OutagePagesReader({**self.options, **days}).partitions()]

    def read(self, partition: DaysPartition):
        return OutagePagesReader({**self.options, **partition.days}).read(partition.page)


def _checked(options: dict) -> dict:
    if options.get("dataset") not in ("facility", "generator", "us"):
        raise ValueError("option 'dataset' must be 'facility', 'generator' or 'us'")
    return options


class OutagePagesSource(DataSource):
    """Records of one dataset of the remote paged service, one partition per page."""

    @classmethod
    def name(cls):
        return "outage_pages_api"

    def schema(self):
        return RECORDS_SCHEMA

    def reader(self, schema):
        return OutagePagesReader(_checked(self.options))

    def streamReader(self, schema):
        return OutagePagesStreamReader(_checked(self.options))
