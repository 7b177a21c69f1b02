"""Per-row HTTP requests executed in Spark tasks."""

import time
import urllib.error
import urllib.request
from collections import OrderedDict
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from moodwire.functions.text import url_host

USER_AGENT = "moodwire-collector/1.0"
TIMEOUT_SECONDS = 30
# A larger response fails its row before it can exhaust the task's memory.
MAX_BODY_BYTES = 32 << 20

# Maximum rows per output batch, which bounds the number of response bodies held in memory.
_ROWS_PER_SLICE = 32
_BYTES_PER_READ = 1 << 16
_REPLY_TYPE = pa.struct(
    {
        "status": pa.int32(),
        "body": pa.string(),
        "error": pa.string(),
        "received_at": pa.timestamp("us", "UTC"),
    }
)


class Response(NamedTuple):
    """The status code and body of an HTTP response."""

    status: int
    body: str | None


# Sends a GET to a URL, or a POST if a JSON payload is given. Raises if there is no response.
Client = Callable[[str, str | None], Response]


def send(
    url: str,
    payload: str | None = None,
    timeout: float = TIMEOUT_SECONDS,
    max_bytes: int = MAX_BODY_BYTES,
) -> Response:
    """Send a single HTTP request with the fixed User-Agent, without retrying.

    Raises if the connection is idle for `timeout` seconds, the response is still arriving after
    that time, or the body exceeds `max_bytes`. The body is never truncated.
    """
    deadline = time.monotonic() + timeout
    url_parts = urlsplit(url)
    # URLs are untrusted input, and urllib would also open `file:` URLs.
    if url_parts.scheme not in ("http", "https"):
        raise ValueError(f"not an http(s) url: {url}")
    ascii_url = url_parts._replace(
        netloc=url_parts.netloc.encode("idna").decode()
    ).geturl()
    request = urllib.request.Request(
        quote(ascii_url, safe="%:/?#[]@!$&'()*+,;="), headers={"User-Agent": USER_AGENT}
    )
    if payload is not None:
        request.data = payload.encode()
        request.add_header("Content-Type", "application/json; charset=utf-8")
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            charset = response.headers.get_content_charset("utf-8")
            return Response(
                response.status,
                _decode_body(_read_body(response, deadline, max_bytes), charset),
            )
    except urllib.error.HTTPError as http_error:
        http_error.close()
        return Response(http_error.code, None)


def request_per_row(
    df: DataFrame,
    client: Client,
    url: Column,
    payload: Column | None = None,
    *,
    host_pause: float = 0.0,
    initial_wait: float = 0.0,
) -> DataFrame:
    """Request `url` once per row and add `reply`: (`status`, `body`, `error`, `received_at`).

    A non-2xx status or an exception sets `error` for that row only. No request is sent for a null
    URL. Each task waits `initial_wait` seconds before its first request and `host_pause` seconds
    between requests to the same host. Every action on the result resends the requests, so
    materialize it.
    """
    request = F.struct(
        url.alias("url"),
        url_host(url).alias("host"),
        (F.lit(None).cast("string") if payload is None else payload).alias("payload"),
    )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        caller = _RateLimitedCaller(client, host_pause, initial_wait)
        for batch in batches:
            for offset in range(0, batch.num_rows, _ROWS_PER_SLICE):
                chunk = batch.slice(offset, _ROWS_PER_SLICE)
                responses = [
                    caller.call(**fields) for fields in chunk["_request"].to_pylist()
                ]
                output_batch = chunk.drop_columns("_request")
                yield output_batch.append_column(
                    "reply", pa.array(responses, _REPLY_TYPE)
                )

    schema = StructType(list(df.schema)).add("reply", from_arrow_type(_REPLY_TYPE))
    return df.withColumn("_request", request).mapInArrow(fetch_partition, schema)


class _RateLimitedCaller:
    """Sends one task's requests with per-host rate limiting."""

    def __init__(self, client: Client, host_pause: float, initial_wait: float) -> None:
        self.client = client
        self.host_pause = host_pause
        self.first_call_at = time.monotonic() + initial_wait
        self.resting_until: OrderedDict[str | None, float] = OrderedDict()

    def call(
        self, url: str | None, host: str | None, payload: str | None
    ) -> tuple | None:
        if url is None:
            return None
        self._wait_for(host)
        try:
            status, body = self.client(url, payload)
            error = None if 200 <= status < 300 else f"HTTP {status}"
        except Exception as exc:
            status, body, error = None, None, f"{type(exc).__name__}: {exc}"
        self.resting_until[host] = time.monotonic() + self.host_pause
        return status, body, error, datetime.now(UTC)

    def _wait_for(self, host: str | None) -> None:
        now = time.monotonic()
        while self.resting_until and next(iter(self.resting_until.values())) <= now:
            self.resting_until.popitem(last=False)
        time.sleep(max(0.0, self.resting_until.pop(host, self.first_call_at) - now))


def _read_body(response: BinaryIO, deadline: float, max_bytes: int) -> bytes:
    content = bytearray()
    while chunk := response.read1(_BYTES_PER_READ):
        content += chunk
        if time.monotonic() > deadline:
            raise TimeoutError("the answer did not end in time")
        if len(content) > max_bytes:
            raise ValueError(f"the answer has more than {max_bytes} bytes")
    if getattr(response, "length", None):
        raise ConnectionError("the answer ended before its stated length")
    return bytes(content)


def _decode_body(content: bytes, charset: str) -> str:
    try:
        return content.decode(charset, errors="replace")
    except LookupError:
        return content.decode(errors="replace")
