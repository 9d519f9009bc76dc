"""Test crawls with fake transports that return synthetic responses inside each Spark task."""

import io
import json
import time
import urllib.error
import urllib.request
import urllib.response
from itertools import accumulate

import pytest
from pyspark.errors import PythonException

from cardmill.jobs import crawl
from cardmill.jobs.crawl import fetch_listing_pages, fetch_responses
from cardmill.operators.listings import ListingEndpoint
from cardmill.operators.requests import Endpoints, owed_requests, plan_requests
from cardmill.operators.responses import classify_responses, failed_ids, first_success
from cardmill.schemas import CARD, CONTENT, INFO, RESPONSES
from cardmill.sources import transport
from cardmill.sources.storage import Location
from cardmill.sources.transport import Client, Reply, http_get
from tests.support import (
    card_payload,
    collect_column,
    make_df,
    make_response,
    collect_sorted_rows,
)

DESCRIPTION_PAYLOAD = json.dumps({"description": "From the info card"})


def make_ids_df(spark, *ids):
    return make_df(spark, "nm_id long", zip(ids))


def test_plans_requests_for_single_id(spark):
    plan_df = plan_requests(make_ids_df(spark, 123456789))
    waits = collect_sorted_rows(plan_df, "source", "attempt", "wait_after_s")
    assert [wait for source, _, wait in waits if source == CARD] == [0.5, 1, 2, 0]
    assert [wait for source, _, wait in waits if source == CONTENT] == [
        0,
        0.5,
        0,
        1,
        0,
        2,
        0,
        0,
    ]
    assert [
        url
        for _, url in collect_sorted_rows(plan_df.filter("host > 0"), "attempt", "url")
    ] == [
        f"http://basket-{host}.example.com/vol1234/part123456/123456789/info/ru/card.json"
        for host in ("09", "08", "07", "06")
    ]


def test_endpoints_are_configurable(spark):
    endpoints = Endpoints(
        "c/{nm_id}", "i/{host}", ("x", "y", "z"), (), max_tries=2, backoff_s=3
    )
    plan_df = plan_requests(make_ids_df(spark, 5), endpoints)
    assert [
        row[2:]
        for row in collect_sorted_rows(
            plan_df, "source", "attempt", "url", "wait_after_s"
        )
    ] == [
        *[("c/5", 3), ("c/5", 0)],
        *[("x", 0), ("y", 0), ("z", 3), ("x", 0), ("y", 0), ("z", 0)],
        ("i/01", 3),
    ]


def test_spark_and_client_classify_responses_consistently(spark):
    expected = {
        Reply(200, " {} "): "ok",
        Reply(299, "[]"): "ok",
        Reply(200, "false"): "ok",
        Reply(200, "null"): "bad_json",
        Reply(204, ""): "bad_json",
        Reply(200, None): "bad_json",
        Reply(200, "{}<html>"): "bad_json",
        Reply(302, "{}"): "http_error",
        Reply(200, "{}", error="timeout"): "transport_error",
        Reply(None, "{}"): "transport_error",
    }
    responses = [
        make_response(i, 1, **reply._asdict()) for i, reply in enumerate(expected)
    ]
    outcomes = collect_sorted_rows(
        classify_responses(make_df(spark, "responses", responses * 2))
    )
    assert [row[-1] for row in outcomes] == list(expected.values())
    assert all(
        reply.is_ok() == (outcome == "ok") for reply, outcome in expected.items()
    )


def test_first_success_selects_lowest_attempt_across_visits(spark):
    responses = [
        make_response(1, 1, status=500),
        make_response(2, 1, '{"visit": 1}', attempt=2),
        make_response(4, 1, '{"visit": 3}'),
        make_response(3, 1, "[]"),
        make_response(5, 2, "null"),
    ]
    assert collect_sorted_rows(
        first_success(make_df(spark, "responses", responses))
    ) == [
        (1, CARD, 1, 3, "[]"),
        (2, CARD, None, None, "{}"),
    ]


def make_fake_marketplace():
    """Create a client with a fake transport.

    ID 1 succeeds immediately, ID 2 succeeds on the third attempt, ID 3 always times out, and
    ID 4 raises an unexpected exception on its card request.
    """

    def fake_transport(request, timeout_s):
        if request["nm_id"] == 3:
            raise TimeoutError(f"no answer in {timeout_s} s")
        if request["nm_id"] == 4 and request["source"] == CARD:
            raise KeyError("a bug")
        if request["nm_id"] == 2:
            return Reply(200, "{}") if request["attempt"] == 3 else Reply(503)
        return Reply(200, DESCRIPTION_PAYLOAD)

    return Client(fake_transport, wait=False)


def count_attempts(log_df):
    return {
        row[:2]: row[2]
        for row in collect_sorted_rows(log_df.groupBy("nm_id", "source").count())
    }


def test_retries_stop_at_first_success_per_source(spark, tmp_path):
    log_df = fetch_responses(
        make_ids_df(spark, 1, 2, 3, 4),
        tmp_path / "log",
        make_fake_marketplace(),
        wave_size=4,
    )

    assert count_attempts(log_df) == {
        **{(1, CARD): 1, (1, INFO): 1},
        **{(2, CARD): 3, (2, INFO): 3, (2, CONTENT): 3},
        **{(3, CARD): 4, (3, INFO): 3, (3, CONTENT): 8},
        **{(4, CARD): 1, (4, INFO): 1},
    }
    assert len(set(collect_column(log_df, "response_id"))) == log_df.count()
    assert set(collect_column(log_df.filter("nm_id = 3"), "error")) == {
        "TimeoutError: no answer in 10.0 s"
    }
    assert collect_sorted_rows(failed_ids(log_df)) == [(4, "KeyError: 'a bug'")]


def test_resumed_crawl_skips_logged_requests(spark, tmp_path):
    saved_responses = [
        make_response(1, 2, status=503),
        make_response(2, 2, "{}", source=INFO),
        make_response(3, 1, None, error="KeyError", fatal=True),
    ]
    ids_df = make_ids_df(spark, 1, 2)
    partial_log_df = make_df(spark, "responses", saved_responses)
    partial_log_df.write.parquet(str(tmp_path / "log"))
    assert collect_sorted_rows(owed_requests(ids_df, partial_log_df)) == [
        (1, CARD, 2, 3),
        (1, INFO, 1, 3),
        (2, CARD, 2, 3),
        (2, CONTENT, 1, 8),
    ]

    log_df = fetch_responses(ids_df, tmp_path / "log", make_fake_marketplace())

    assert count_attempts(log_df) == {
        (1, CARD): 2,
        (1, INFO): 1,
        (2, CARD): 3,
        (2, INFO): 1,
        (2, CONTENT): 3,
    }
    assert owed_requests(ids_df, log_df).isEmpty()
    assert failed_ids(log_df).isEmpty()


def make_crashing_client(request_log_path, crash_id):
    """Create a client that crashes its task on the first request for ``crash_id``.

    Every requested ID is appended to ``request_log_path``.
    """

    def fake_transport(request, timeout_s):
        logged_ids = request_log_path.read_text() if request_log_path.exists() else ""
        request_log_path.write_text(f"{logged_ids}{request['nm_id']} ")
        if request["nm_id"] == crash_id and str(crash_id) not in logged_ids.split():
            raise SystemExit("the executor is lost")
        return Reply(200, DESCRIPTION_PAYLOAD)

    return Client(fake_transport, max_concurrent=1, chains_per_batch=4)


def test_task_retry_repeats_at_most_one_batch(spark, tmp_path):
    requests_df = spark.range(14).selectExpr("id AS nm_id", "1 AS attempt")
    log_path = tmp_path / "log"
    client = make_crashing_client(tmp_path / "asked", 9)

    def run_task():
        return collect_sorted_rows(
            client.send_saving(
                requests_df, ["nm_id"], RESPONSES, Location(spark, log_path)
            )
        )

    with pytest.raises(PythonException):
        run_task()
    assert run_task() == [(2, 14), (4, 4), (4, 8), (4, 12)]
    assert (tmp_path / "asked").read_text().split() == [
        *map(str, [*range(10), *range(8, 14)])
    ]
    saved_rows = collect_sorted_rows(
        spark.read.parquet(str(log_path)), "response_id", "nm_id"
    )
    assert saved_rows == list(enumerate(range(14), 1))


def test_interrupted_crawl_preserves_completed_batches(spark, tmp_path):
    ids_df = make_ids_df(spark, *range(1, 8))
    client = make_crashing_client(tmp_path / "asked", 6)
    with pytest.raises(PythonException):
        fetch_responses(ids_df, tmp_path / "log", client)
    log_df = fetch_responses(ids_df, tmp_path / "log", client)
    assert count_attempts(log_df) == {
        (n, source): 1 for n in range(1, 8) for source in (CARD, INFO)
    }
    assert (tmp_path / "asked").read_text().replace(" ", "") == "11223344556" + "556677"


def test_log_falls_back_to_spark_writer_for_unsupported_filesystem(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(crawl, "ARROW_SCHEMES", ())
    log_df = fetch_responses(
        make_ids_df(spark, 2), tmp_path / "log", make_fake_marketplace()
    )
    assert count_attempts(log_df) == {(2, CARD): 3, (2, INFO): 3, (2, CONTENT): 3}
    assert len(set(collect_column(log_df, "response_id"))) == 9


@pytest.mark.parametrize("limit", [3, 20])
def test_concurrency_limit_applies_across_tasks(spark, limit):
    def slow_transport(request, timeout_s):
        start_time = time.time()
        time.sleep(0.03)
        return Reply(200, json.dumps([start_time, time.time()]))

    requests_df = spark.range(8 * limit).selectExpr("id AS nm_id", "1 AS attempt")
    responses_df = Client(slow_transport, max_concurrent=limit).send(
        requests_df, ["nm_id"], RESPONSES
    )
    intervals = map(json.loads, collect_column(responses_df, "body"))
    events = sorted(
        event for start, end in intervals for event in ((start, 1), (end, -1))
    )
    assert 1 < max(accumulate(delta for _, delta in events)) <= limit


def test_backoff_adds_jitter_and_can_be_disabled(monkeypatch):
    waits = []
    monkeypatch.setattr(transport.time, "sleep", waits.append)
    attempts = [{"wait_after_s": wait} for wait in (0.5, 0, 2)] + [
        {"wait_if_limited_s": 9}
    ]

    assert len(Client(lambda *_: Reply(429), wait=False).try_in_turn(attempts)) == 4
    assert waits == []
    Client(lambda *_: Reply(429)).try_in_turn(attempts)
    assert [0 <= wait - base <= 0.5 for wait, base in zip(waits, (0.5, 2, 9))] == [
        True
    ] * 3


def test_http_get_returns_error_status_as_reply(monkeypatch):
    def raise_http_error(opener, request, timeout):
        body = io.BytesIO(f"{request.get_header('User-agent')} {timeout}".encode())
        raise urllib.error.HTTPError(
            request.full_url, 429, "", {"Content-Type": "text/plain"}, body
        )

    monkeypatch.setattr(urllib.request.OpenerDirector, "open", raise_http_error)
    reply = http_get({"url": "https://card.example.com/"}, 3)
    assert reply == Reply(429, f"{transport.USER_AGENT} 3", "text/plain")


def test_http_get_does_not_follow_redirects(monkeypatch):
    def fake_http_open(handler, request):
        status = 200 if request.full_url.endswith("moved") else 302
        headers = {"location": "http://card.example.com/moved"}
        response = urllib.response.addinfourl(
            io.BytesIO(b"{}"), headers, request.full_url, status
        )
        response.msg = ""
        return response

    monkeypatch.setattr(urllib.request.HTTPHandler, "http_open", fake_http_open)
    assert http_get({"url": "http://card.example.com/"}, 3).status == 302


def test_http_get_reads_body_and_content_type():
    reply = http_get({"url": "data:application/json,%22%D1%8F%22"}, 3)
    assert (reply.body, reply.content_type) == ('"я"', "application/json")


def test_listing_crawl_falls_back_only_for_empty_pages(spark, tmp_path):
    def fake_transport(request, timeout_s):
        pages = {
            "boots/1?lang=ru&regions=1": Reply(
                200, card_payload({"id": 5}), "application/json"
            ),
            "boots/2?lang=ru&regions=1": Reply(200, card_payload(), "application/json"),
            "boots/2?lang=ru&regions=2": Reply(
                200, card_payload({"id": 7}), "application/json"
            ),
        }
        return pages.get(request["url"], Reply(429))

    endpoint = ListingEndpoint(
        "{shard}/{page}", {"lang": "ru", "regions": "1"}, {"regions": "2"}
    )
    categories_df = make_df(
        spark, "categories", [(0, 10, "Boots", "boots"), (1, 11, "Hidden", None)]
    )
    log_df = fetch_listing_pages(
        categories_df, tmp_path / "log", Client(fake_transport, wait=False), 3, endpoint
    )
    assert collect_sorted_rows(
        log_df, "page_url", "region_rank", "regions", "status", "paused"
    ) == [
        ("boots/1", 0, "1", 200, False),
        ("boots/2", 0, "1", 200, False),
        ("boots/2", 1, "2", 200, False),
        ("boots/3", 0, "1", 429, True),
    ]


def test_enrichment_join_is_not_repeated_per_batch(spark, tmp_path):
    proxies_df = make_df(
        spark, "nm_id long, wave string", [(n, f"p{n}") for n in range(6)]
    )
    enrich_calls = []

    def with_proxy(requests_df):
        enrich_calls.append(requests_df)
        return requests_df.join(proxies_df, "nm_id")

    client = Client(
        lambda request, _: Reply(200, "{}", trace_id=request["wave"]),
        2,
        enrich=with_proxy,
    )
    log_df = fetch_responses(
        proxies_df.select("nm_id"), tmp_path / "log", client, wave_size=5
    )
    assert collect_sorted_rows(log_df, "nm_id", "trace_id") == sorted(
        collect_sorted_rows(proxies_df) * 3
    )
    assert len(enrich_calls) == 2
