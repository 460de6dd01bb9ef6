"""Sources of listing pages for a crawl: the live listing service or saved responses."""

import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame

from foldersift.schemas import LISTING_KEY, PAGES
from foldersift.sources.scratch import SaveFn

# fetch(user_email, page_token, fields, search) returns the body of one response.
FetchFn = Callable[[str, str | None, str, str | None], str]

# A fetch id packs the run id, user ordinal and page number into its decimal digits.
_USERS_PER_RUN = 10**6
_PAGES_PER_LISTING = 10**7

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_PAGES_ARROW_SCHEMA = pa.schema(
    {name: _ARROW_TYPES[dtype] for name, dtype in PAGES.columns.items()}
)


class PageSource(Protocol):
    """Provides listing pages and limits the size of a crawl step. Progress is saved per step."""

    listings_per_step: int | None
    pages_per_step: int | None

    def responses(
        self, cursors: DataFrame, fields: str, search: str | None, save: SaveFn
    ) -> DataFrame:
        """Return the next pages of the listings at ``cursors``, including invalid responses.

        Each cursor is a request with the ``page_count`` consumed so far. ``fields`` and ``search``
        use the service's query syntax and are passed through unparsed. The result must be stable
        across reads; ``save`` materializes it for as long as it is needed.
        """


@dataclass(frozen=True)
class SavedResponses:
    """Replays recorded pages, which reflect the fields and search they were recorded with."""

    pages: DataFrame
    listings_per_step: int | None = None
    pages_per_step: int | None = None

    def responses(
        self, cursors: DataFrame, fields: str, search: str | None, save: SaveFn
    ) -> DataFrame:
        return self.pages


@dataclass(frozen=True)
class LiveService:
    """Calls ``fetch`` on the executors, for up to ``connections`` listings at a time.

    A listing's pages are fetched sequentially, since each holds the next page token. They are
    yielded one at a time, so a long listing needs no more memory than a short one. An exception
    counts as an error page; after ``attempts`` invalid responses, only that listing is abandoned.
    """

    fetch: FetchFn
    connections: int = 16
    attempts: int = 3
    pause_seconds: float = 1.0
    listings_per_step: int = 2000
    pages_per_step: int = 25

    def responses(
        self, cursors: DataFrame, fields: str, search: str | None, save: SaveFn
    ) -> DataFrame:
        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for cursor in batch.to_pylist():
                    for page in self._pages(cursor, fields, search):
                        yield pa.RecordBatch.from_pylist([page], _PAGES_ARROW_SCHEMA)

        partitioned_cursors = cursors.repartition(self.connections, *LISTING_KEY)
        return save(partitioned_cursors.mapInArrow(fetch_partition, PAGES.ddl))

    def _pages(self, cursor: dict, fields: str, search: str | None) -> Iterator[dict]:
        if not 0 <= cursor["user_ord"] < _USERS_PER_RUN:
            raise ValueError(f"A run can list at most {_USERS_PER_RUN:,} users")
        listing_id = cursor["run_id"] * _USERS_PER_RUN + cursor["user_ord"]
        token = cursor["resume_token"] or None
        seen_tokens = set()
        for page_no in range(cursor["page_count"], _PAGES_PER_LISTING)[
            : self.pages_per_step
        ]:
            body, next_token = self._answer(cursor["user_email"], token, fields, search)
            yield cursor | {
                "fetch_id": listing_id * _PAGES_PER_LISTING + page_no,
                "page_no": page_no,
                "page_token": token,
                "landed_at": datetime.now(UTC).replace(tzinfo=None),
                "body": body,
            }
            seen_tokens.add(token)
            token = next_token
            if token is None or token in seen_tokens:
                return

    def _answer(self, *request: str | None) -> tuple[str | None, str | None]:
        """Fetch one page, retrying with exponential backoff.

        Returns the first valid body and its next page token, or the last body if all attempts fail.
        """
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.pause_seconds * 2 ** (attempt - 1))
            try:
                body = self.fetch(*request)
            except Exception as error:
                body = json.dumps({"error": {"message": repr(error)}})
            is_valid, next_token = _parse_next_token(body)
            if is_valid:
                break
        return body, next_token


def _parse_next_token(body: str | None) -> tuple[bool, str | None]:
    """Parse a response body and return ``(is_valid, next_token)``."""
    try:
        response = json.loads(body)
    except (TypeError, ValueError):
        return False, None
    if not isinstance(response, dict) or not isinstance(response.get("files"), list):
        return False, None
    token = response.get("nextPageToken")
    return True, token if isinstance(token, str) and token else None
