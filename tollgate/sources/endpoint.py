"""HTTP client for paginated feeds. This module is pickled by value so it can run on executors."""

import json
import sys
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Reply = tuple[int | None, str | None]
Fetch = Callable[[str, Mapping[str, str], float], Reply]


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> Reply:
    """GET a URL and return its status and body, or (None, None) on a network or decoding error."""
    try:
        with urlopen(Request(url, headers=dict(headers)), timeout=timeout) as response:
            # A file:// response has no status code.
            return response.status or int(HTTPStatus.OK), response.read().decode(
                "utf-8-sig"
            )
    except HTTPError as error:
        return error.code, str(error.reason)
    except (OSError, HTTPException, UnicodeDecodeError):
        return None, None


@dataclass(frozen=True)
class Endpoint:
    """A paginated endpoint that returns one JSON array per page.

    Attributes:
        url: A template with `{offset}` and `{limit}`. It must specify a stable sort order.
        page_size: Records per request; must not exceed the feed's maximum page size.
        max_rows: Maximum number of records to fetch. By default the entire feed is read.
        attempts: Maximum attempts per page, with exponential backoff starting at `pause_seconds`.
        fetch: Sends one request; override it for feeds that need more than custom headers.
    """

    url: str
    page_size: int = 5_000
    max_rows: int | None = None
    attempts: int = 4
    pause_seconds: float = 1.0
    timeout_seconds: float = 60.0
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    fetch: Fetch = http_get

    def __post_init__(self) -> None:
        if "{offset}" not in self.url:
            raise ValueError("the feed's URL needs an {offset} slot")
        if self.page_size < 1 or self.attempts < 1:
            raise ValueError("page_size and attempts must be at least 1")

    def responses(self, pages: Iterable[int]) -> Iterator[dict]:
        """Fetch `pages` and yield a log entry per attempt, until a page is empty or out of retries.

        Each entry has the `requested` record count and, for a valid response, the `received` count.
        """
        for page_no in pages:
            offset = page_no * self.page_size
            limit = self.page_size
            if self.max_rows is not None:
                limit = min(limit, self.max_rows - offset)
            if limit <= 0:
                return
            url = self.url.replace("{offset}", str(offset)).replace(
                "{limit}", str(limit)
            )
            received = yield from self._attempts(url, page_no, limit)
            if not received:
                return

    def _attempts(self, url: str, page_no: int, requested: int) -> Iterator[dict]:
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.pause_seconds * 2 ** (attempt - 1))
            status, body = self.fetch(url, self.headers, self.timeout_seconds)
            received = _count_records(body) if status == HTTPStatus.OK else None
            yield {
                "response_id": page_no * self.attempts + attempt,
                "page_no": page_no,
                "fetched_at": datetime.now(UTC),
                "http_status": status,
                "body": body,
                "requested": requested,
                "received": received,
            }
            if received is not None:
                return received
        return None


def _count_records(body: str | None) -> int | None:
    """Return the length of a JSON array of objects, or None if invalid (including NaN/Infinity)."""
    try:
        parsed = json.loads(body or "", parse_constant=int)
    except ValueError:
        return None
    is_valid = isinstance(parsed, list) and all(
        isinstance(record, dict) for record in parsed
    )
    return len(parsed) if is_valid else None
