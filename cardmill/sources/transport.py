"""Send a DataFrame of planned HTTP requests from the executors."""

import random
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from http import HTTPStatus
from http.client import HTTPException
from itertools import batched, chain
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardmill.errors import ConfigurationError
from cardmill.functions.json_walk import decode_or_none
from cardmill.sources.storage import Location, arrow_file_system

USER_AGENT = "Mozilla/5.0 (compatible; cardmill)"

_IDS_PER_TASK = 2**33


class Reply(NamedTuple):
    """The response to a single request. ``error`` describes a network failure."""

    status: int | None = None
    body: str | None = None
    content_type: str | None = None
    error: str | None = None
    trace_id: str | None = None

    def is_ok(self) -> bool:
        is_success = self.error is None and 200 <= (self.status or 0) <= 299
        return is_success and decode_or_none(self.body) is not None


Request = Mapping[str, Any]
Transport = Callable[[Request, float], Reply]


class _NoRedirectHandler(urllib.request.HTTPRedirectHandler):
    def redirect_request(self, *args: Any) -> None:
        return None


def http_get(request: Request, timeout_s: float) -> Reply:
    """Send a GET request on a new connection. Redirects are returned, not followed."""
    prepared = urllib.request.Request(
        request["url"], headers={"User-Agent": USER_AGENT}
    )
    try:
        response = urllib.request.build_opener(_NoRedirectHandler).open(
            prepared, timeout=timeout_s
        )
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        body = response.read().decode("utf-8", "replace")
        return Reply(response.status, body, response.headers.get("Content-Type"))


@dataclass(frozen=True)
class Client:
    """An HTTP client that sends requests from the executors.

    ``transport`` is called from multiple threads with a request row and the timeout. It reports a
    network failure by raising ``OSError`` or setting ``Reply.error``; non-network exceptions are
    logged as ``fatal`` and abort only that retry chain. ``enrich`` may add request columns for the
    transport to read, such as a per-host proxy. A multi-wave crawl enriches all waves at once and
    stages the result as Parquet in the shared directory. Each task buffers the responses of
    ``chains_per_batch`` chains at a time.
    """

    transport: Transport = http_get
    max_concurrent: int = 10
    timeout_s: float = 10.0
    jitter_s: float = 0.5
    wait: bool = True
    enrich: Callable[[DataFrame], DataFrame] | None = None
    chains_per_batch: int = 1_000

    def __post_init__(self) -> None:
        if min(self.max_concurrent, self.chains_per_batch) < 1:
            raise ConfigurationError(
                "max_concurrent and chains_per_batch must be at least 1"
            )

    def send(
        self,
        requests: DataFrame,
        chain_by: Sequence[str],
        log_schema: StructType,
        first_id: int = 1,
    ) -> DataFrame:
        """Return one ``log_schema`` row per request sent. Save the result before using it.

        Requests with equal ``chain_by`` columns form a retry chain, tried in ``attempt`` order
        until one succeeds. The backoff after a failure is ``wait_after_s``, or after HTTP 429
        ``wait_if_limited_s`` if that is longer. At most ``max_concurrent`` chains run at a time
        across the cluster. Each response gets a ``response_id`` of at least ``first_id``.
        """
        chains, num_tasks = self._chains(requests, chain_by)
        client = replace(self, enrich=None)
        schema = to_arrow_schema(log_schema)

        def send_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, chain_batch in client._numbered(batches, first_id):
                yield client._answers(chain_batch, ids, num_tasks, schema)

        return chains.mapInArrow(send_chains, log_schema)

    def send_saving(
        self,
        requests: DataFrame,
        chain_by: Sequence[str],
        log_schema: StructType,
        folder: Location,
        first_id: int = 1,
    ) -> DataFrame:
        """Like :meth:`send`, but tasks commit each batch of responses as a file in ``folder``.

        Batches and their file names are deterministic given the requests. A retried task skips
        existing files, so it resends at most one batch. The result holds each file's response
        count (``answers``) and ``last_id``. Executors access the directory through Arrow's file
        systems.
        """
        chains, num_tasks = self._chains(requests, chain_by)
        client = replace(self, enrich=None)
        schema = to_arrow_schema(log_schema)
        uri = folder.uri
        folder.make_folder()

        def send_and_save_chains(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, root = arrow_file_system(uri)
            for ids, chain_batch in client._numbered(batches, first_id):
                path = f"{root}/part-{ids.start:019d}.parquet"
                tmp_path = f"{root}/_{uuid.uuid4()}"
                if not fs.get_file_info(path).is_file:
                    responses = pa.table(
                        client._answers(chain_batch, ids, num_tasks, schema)
                    )
                    pq.write_table(responses, tmp_path, filesystem=fs)
                    fs.move(tmp_path, path)
                num_rows = pq.read_metadata(path, filesystem=fs).num_rows
                yield pa.record_batch({"answers": [num_rows], "last_id": [ids[-1]]})

        return chains.mapInArrow(send_and_save_chains, "answers long, last_id long")

    def _chains(
        self, requests: DataFrame, chain_by: Sequence[str]
    ) -> tuple[DataFrame, int]:
        """Return one row per retry ``chain``, in deterministic order, and the number of tasks."""
        requests = self.enrich(requests) if self.enrich else requests
        num_tasks = min(
            self.max_concurrent, requests.sparkSession.sparkContext.defaultParallelism
        )
        request = F.struct(
            "attempt", *[name for name in requests.columns if name != "attempt"]
        )
        chains = (
            requests.repartition(num_tasks, *chain_by)
            .groupBy(*chain_by)
            .agg(F.sort_array(F.collect_list(request)).alias("chain"))
            .sortWithinPartitions(*chain_by)
        )
        return chains.select("chain"), num_tasks

    def _numbered(
        self, batches: Iterator[pa.RecordBatch], first_id: int
    ) -> Iterator[tuple[range, Sequence[Sequence[Request]]]]:
        """Yield this task's chains in batches, reserving an id for every planned request."""
        start = first_id + TaskContext.get().partitionId() * _IDS_PER_TASK
        chains = chain.from_iterable(batch["chain"].to_pylist() for batch in batches)
        for chain_batch in batched(chains, self.chains_per_batch):
            ids = range(start, start := start + sum(map(len, chain_batch)))
            yield ids, chain_batch

    def _answers(
        self,
        chains: Sequence[Sequence[Request]],
        ids: range,
        num_tasks: int,
        schema: pa.Schema,
    ) -> pa.RecordBatch:
        # Split the concurrency slots across tasks so the total never exceeds max_concurrent.
        slots = range(TaskContext.get().partitionId(), self.max_concurrent, num_tasks)
        with ThreadPoolExecutor(len(slots)) as pool:
            map_fn = pool.map if len(slots) > 1 else map
            attempts = chain.from_iterable(map_fn(self.try_in_turn, chains))
            entries = [
                entry | {"response_id": id_} for entry, id_ in zip(attempts, ids)
            ]
        return pa.RecordBatch.from_pylist(entries, schema)

    def try_in_turn(self, requests: Sequence[Request]) -> list[dict]:
        """Send a chain's requests in order until one succeeds; return a log entry per attempt."""
        attempts = []
        for request in requests:
            fetched_at = datetime.now(UTC)
            start_time = time.monotonic()
            response, fatal = self._ask(request)
            elapsed_ms = int(1000 * (time.monotonic() - start_time))
            rate_limited = response.status == HTTPStatus.TOO_MANY_REQUESTS
            metadata = {
                "fetched_at": fetched_at,
                "elapsed_ms": elapsed_ms,
                "fatal": fatal,
            }
            attempts.append(
                {**request, **response._asdict(), **metadata, "paused": rate_limited}
            )
            if fatal or response.is_ok():
                break
            self._pause(request, rate_limited)
        return attempts

    def _ask(self, request: Request) -> tuple[Reply, bool]:
        try:
            return self.transport(request, self.timeout_s), False
        except Exception as error:
            fatal = not isinstance(error, OSError | HTTPException)
            return Reply(error=f"{type(error).__name__}: {error}"), fatal

    def _pause(self, request: Request, rate_limited: bool) -> None:
        backoff_s = request.get("wait_after_s", 0)
        if rate_limited:
            backoff_s = max(backoff_s, request.get("wait_if_limited_s", 0))
        if self.wait and backoff_s:
            time.sleep(backoff_s + random.uniform(0, self.jitter_s))
