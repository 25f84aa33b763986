"""Fetches a table of listings on the executors and lands every response, good or bad."""

import json
import sys
import time
from base64 import b64encode
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property
from http import HTTPStatus
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablesync.errors import ConfigurationError
from tablesync.functions.expressions import typed_null
from tablesync.operators.evolve import union_all
from tablesync.sinks.workspace import stage_measured
from tablesync.sources.feeds import Api
from tablesync.sources.responses import NO_RESPONSE_STATUS

# Sends a GET for a URL with query parameters. Returns the status and the body, or raises OSError.
Transport = Callable[[str, Mapping[str, str]], tuple[int, str]]

_RESPONSE_SCHEMA = "response_id bigint, page_ref string, attempt int, http_status int, fetched_at timestamp, body string"
_REQUEST_COLUMNS = ["url", "params", "not_before", "result_cap"]
# The pages that a response leaves to other tasks, and how to ask for them.
_PLANNED_SCHEMA = "planned struct<url: string, params: map<string, string>, first: bigint, last: bigint, step: bigint>"
# The last of so many planned pages plans the next ones, so that a wrong total cannot flood the API.
_PAGES_PER_PLAN = 2_000
# Client errors that may pass: rate limits (GitHub reports some as 403) and timeouts.
_RETRYABLE_CLIENT_ERRORS = (
    HTTPStatus.FORBIDDEN,
    HTTPStatus.REQUEST_TIMEOUT,
    HTTPStatus.TOO_MANY_REQUESTS,
)
_TASK_BITS = 10
_BATCH_BYTES = 16 << 20


@dataclass(frozen=True)
class Client:
    """How to reach an API.

    Attributes:
        max_concurrency: The number of tasks that fetch, and so of requests in flight at any time.
        max_retries: How often a page is asked for again before it is given up.
        initial_delay: The seconds before the first retry; each further one waits `backoff_factor` times as
            long, up to `max_delay`.
    """

    transport: Transport
    max_concurrency: int = 8
    max_retries: int = 3
    initial_delay: float = 1.0
    backoff_factor: float = 2.0
    max_delay: float = 60.0

    @property
    def delays(self) -> list[float]:
        """The seconds to wait before each attempt at a page."""
        waits = (
            self.initial_delay * self.backoff_factor**retry
            for retry in range(self.max_retries)
        )
        return [0.0, *(min(wait, self.max_delay) for wait in waits)]


class HttpTransport:
    """HTTP through the `requests` package. Credentials stay in here and never reach a column or a plan.

    `headers` may be a function, which is called before each request and so can renew a short-lived token.
    """

    def __init__(
        self,
        headers: Mapping[str, str] | Callable[[], Mapping[str, str]],
        timeout: float = 60.0,
    ):
        self._headers, self._timeout = headers, timeout

    @classmethod
    def bearer(cls, token: str) -> "HttpTransport":
        """Signs in with an access token, as GitHub expects."""
        return cls({"Authorization": f"Bearer {token}"})

    @classmethod
    def basic(cls, user: str, password: str) -> "HttpTransport":
        """Signs in with an email address and an API token, as Jira expects."""
        return cls(
            {
                "Authorization": "Basic "
                + b64encode(f"{user}:{password}".encode()).decode()
            }
        )

    @cached_property
    def session(self):
        """The connection pool, opened in the task that first needs it."""
        import requests

        return requests.Session()

    def __call__(self, url: str, params: Mapping[str, str]) -> tuple[int, str]:
        headers = self._headers() if callable(self._headers) else self._headers
        response = self.session.get(
            url, params=params, headers=headers, timeout=self._timeout
        )
        return response.status_code, response.content.decode(errors="replace")


def _get_nested_value(value: object, path: str | None) -> object:
    for name in path.split(".") if path else ():
        value = value.get(name) if isinstance(value, dict) else None
    return value


def _is_before(text: object, bound: datetime) -> bool:
    try:
        return datetime.fromisoformat(text) < bound
    except (TypeError, ValueError):
        return False


class _Paginator:
    """Reads one task's listings, page after page. `feeds` gives each feed's paging, list and cursor path.

    A request starts at `start_ref`, or else at the first page, and follows the listing from there if it `goes_on`.
    """

    def __init__(self, client: Client, feeds: Mapping[str, tuple], schema: pa.Schema):
        self._client = client
        self._feeds = feeds
        self._schema = schema
        self._clock = 0

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        landed, size = [], 0
        for request in (request for batch in batches for request in batch.to_pylist()):
            for response in self._listing(request):
                landed.append({**request, **response})
                size += len(response["body"]) + len(request["url"])
                if size >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(landed, self._schema)
                    landed, size = [], 0
        yield pa.RecordBatch.from_pylist(landed, self._schema)

    def _listing(self, request: dict) -> Iterator[dict]:
        paging, _, _ = self._feeds[request["feed"]]
        page_ref = request["start_ref"] or paging.first
        visited = set()
        while page_ref is not None and page_ref not in visited:
            visited.add(page_ref)
            asked, page_ref = page_ref, None
            for response, document in self._attempts(request, asked):
                if document is not None and request["goes_on"]:
                    page_ref, response["planned"] = self._after(
                        request, asked, document
                    )
                yield response

    def _after(
        self, request: dict, page_ref: str, document: object
    ) -> tuple[str | None, dict | None]:
        """The page that this task reads next, or the pages that it leaves to others, or neither at the end."""
        paging, list_member, cursor = self._feeds[request["feed"]]
        records = _get_nested_value(document, list_member)
        bound = request["not_before"]
        cap = request["result_cap"]
        if bound and all(
            _is_before(_get_nested_value(record, cursor), bound) for record in records
        ):
            return None, None
        if cap and (_get_nested_value(document, "total_count") or 0) >= cap:
            return None, None
        pointer, total = (
            _get_nested_value(document, member) if member else None
            for member in (paging.member, paging.total)
        )
        if records and not bound and isinstance(total, int):
            pages = paging.remaining(page_ref, len(records), total)[:_PAGES_PER_PLAN]
            if len(pages) > 1:
                span = {"first": pages[0], "last": pages[-1], "step": pages.step}
                return None, {
                    "url": request["url"],
                    "params": request["params"],
                    **span,
                }
        return paging.following(page_ref, len(records), pointer), None

    def _attempts(self, request: dict, page_ref: str) -> Iterator[tuple[dict, object]]:
        """Every response to a page, and with the good one its document."""
        paging, list_member, _ = self._feeds[request["feed"]]
        url = request["url"]
        params = dict(request["params"])
        if page_ref:
            url, params = (
                (url, {**params, paging.param: page_ref})
                if paging.param
                else (page_ref, {})
            )
        if urlsplit(url)[:2] != urlsplit(request["url"])[:2]:
            # Following a link to another host would hand it the credentials.
            yield self._response(page_ref, 1, NO_RESPONSE_STATUS, ""), None
            return
        for attempt, delay in enumerate(self._client.delays, 1):
            time.sleep(delay)
            status, body, document = self._get(url, params)
            is_good = status == HTTPStatus.OK and isinstance(
                _get_nested_value(document, list_member), list
            )
            yield self._response(page_ref, attempt, status, body), (
                document if is_good else None
            )
            if is_good or (
                400 <= status < 500 and status not in _RETRYABLE_CLIENT_ERRORS
            ):
                return

    def _get(self, url: str, params: dict) -> tuple[int, str, object]:
        try:
            status, body = self._client.transport(url, params)
        except OSError:
            return NO_RESPONSE_STATUS, "", None
        try:
            return status, body, json.loads(body)
        except ValueError:
            return status, body, None

    def _response(self, page_ref: str, attempt: int, status: int, body: str) -> dict:
        # The time and the task's number make an id that is unique and rises without any coordination.
        self._clock = max(self._clock + 1, time.time_ns() // 1000)
        return {
            "response_id": self._clock << _TASK_BITS | TaskContext.get().partitionId(),
            "page_ref": page_ref,
            "attempt": attempt,
            "http_status": status,
            "fetched_at": datetime.now(UTC),
            "body": body,
        }


def fetch(
    requests: DataFrame, api: Api, client: Client, carry: Sequence[str] = ()
) -> DataFrame:
    """Fetches all pages of every listing and returns the responses, staged so that nothing is fetched twice.

    A request has `sync_no`, `feed`, `url` and a map of `params`, and may have the API's context columns
    and others to `carry` over to its responses.

    A listing sorted newest first stops at a page wholly before the optional `not_before`. One whose
    `total_count` reaches the optional `result_cap` stops after its first page, to be split by the caller.

    One task follows a listing from page to page, unless a page gives the total. The rest then become requests of
    their own, which all tasks share. The last of them goes on as usual, in case the listing has grown meanwhile.
    """
    if not 0 < client.max_concurrency <= 1 << _TASK_BITS:
        raise ConfigurationError(
            f"max_concurrency must be between 1 and {1 << _TASK_BITS}"
        )
    optional = {
        "not_before": "timestamp",
        "result_cap": "int",
        **dict.fromkeys(api.context, "string"),
    }
    absent = {
        name: typed_null(kind)
        for name, kind in optional.items()
        if name not in requests.columns
    }
    fetch_id = F.xxhash64("sync_no", "url", F.map_entries("params"))
    opening = {
        "fetch_id": fetch_id,
        "start_ref": typed_null("string"),
        "goes_on": F.lit(True),
    }
    due = requests.withColumns(absent | opening)
    carried = ["fetch_id", "sync_no", "feed", *api.context, *carry]
    schema = StructType(
        [
            *due.select(carried).schema,
            *StructType.fromDDL(f"{_RESPONSE_SCHEMA}, {_PLANNED_SCHEMA}"),
        ]
    ).toNullable()
    feeds = {
        feed.name: (feed.paging, feed.list_member, feed.cursor) for feed in api.feeds
    }
    pager = _Paginator(client, feeds, to_arrow_schema(schema))
    landed = []
    while True:
        spread = due.select(*carried, *_REQUEST_COLUMNS, "start_ref", "goes_on")
        spread = spread.repartition(client.max_concurrency, "fetch_id", "start_ref")
        responses = spread.mapInArrow(lambda batches: pager(batches), schema)
        responses, found = stage_measured(
            responses, "responses", plans=F.count("planned")
        )
        landed.append(responses.drop("planned"))
        if not found["plans"]:
            return union_all(landed)
        due = _expand_planned_requests(responses, carried)


def _expand_planned_requests(responses: DataFrame, carried: Sequence[str]) -> DataFrame:
    pages = F.explode(F.sequence("first", "last", "step")).alias("page")
    return (
        responses.where("planned IS NOT NULL")
        .select(F.struct(*carried).alias("listing"), "planned.*")
        .select("*", pages)
        .selectExpr(
            "listing.*",
            "url",
            "params",
            "timestamp(NULL) AS not_before",
            "int(NULL) AS result_cap",
            "string(page) AS start_ref",
            "page = last AS goes_on",
        )
    )


# The module travels with the task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
