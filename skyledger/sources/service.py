"""HTTP client for the weather archive API. Each request is a DataFrame row and is sent from an executor."""

from __future__ import annotations

import datetime as dt
import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.schemas import MEASURES

TIMEOUT_SECONDS = 60
# Retryable HTTP status codes.
TRANSIENT_STATUSES = (429, 500, 502, 503, 504)


def build_request_query(
    start: Column, end: Column, timezone: Column, variables: Sequence[str] = MEASURES
) -> Column:
    """Build the query string for an inclusive date range at each row's ``latitude`` and ``longitude``."""
    # Keys are the archive API's query parameter names.
    params = {
        "latitude": F.col("latitude").cast("decimal(9, 6)"),
        "longitude": F.col("longitude").cast("decimal(9, 6)"),
        "start_date": start,
        "end_date": end,
        "hourly": F.lit(",".join(variables)),
        "timezone": F.url_encode(timezone),
    }
    return F.concat_ws(
        "&",
        *(
            F.concat(F.lit(f"{name}="), value.cast("string"))
            for name, value in params.items()
        ),
    )


def http_get(url: str) -> tuple[int | None, str | None]:
    """Send a GET request and return the status code and text, or ``(None, None)`` if no response was received."""
    try:
        with urllib.request.urlopen(url, timeout=TIMEOUT_SECONDS) as response:
            return response.status, response.read().decode(errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, error.reason
    except (OSError, http.client.HTTPException):
        return None, None


@dataclass(frozen=True)
class Service:
    """Client for the API at ``url``, limited to ``connections`` concurrent requests.

    Transient failures are retried up to ``retries`` times with exponential backoff.
    """

    url: str
    connections: int = 8
    retries: int = 5
    first_pause_seconds: float = 0.2
    get: Callable[[str], tuple[int | None, str | None]] = http_get

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Send each row's ``query`` and add ``fetched_at``, ``status_code`` and ``body``.

        Failed requests are returned as rows rather than raised. Every evaluation resends the requests, so
        write the result before using it.
        """
        schema = f"{requests_df.schema.toDDL()}, fetched_at timestamp, status_code int, body string"
        return requests_df.repartition(self.connections, "query").mapInArrow(
            self._answer_all, schema
        )

    def ask(self, query: str) -> tuple[int | None, str | None]:
        """Send one request with retries and return the status code and text of the last attempt."""
        status, body = self.get(f"{self.url}?{query}")
        for retry in range(self.retries):
            if status is not None and status not in TRANSIENT_STATUSES:
                break
            time.sleep(self.first_pause_seconds * 2**retry)
            status, body = self.get(f"{self.url}?{query}")
        return status, body

    def _answer_all(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        # Responses can be large, so yield each one as a single-row batch.
        for batch in batches:
            for index, query in enumerate(batch["query"].to_pylist()):
                status, body = self.ask(query)
                yield (
                    batch.slice(index, 1)
                    .append_column(
                        "fetched_at", pa.array([dt.datetime.now(dt.timezone.utc)])
                    )
                    .append_column("status_code", pa.array([status], pa.int32()))
                    .append_column("body", pa.array([body], pa.string()))
                )
