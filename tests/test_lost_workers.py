"""Test crawl recovery from a worker crash, using a separate session with task retries."""

import subprocess
import sys
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

IDS, BATCH = 30, 5

# The fake transport returns synthetic responses and records each request in a file.
CRAWL_SCRIPT = f"""
import os, sys
from pathlib import Path
from cardmill.jobs.crawl import fetch_responses
from cardmill.session import build_session
from cardmill.sources.transport import Client, Reply

folder = Path(sys.argv[1])

def transport(request, timeout_s):
    if request["nm_id"] == 19 and not (folder / "died").exists():
        (folder / "died").touch()
        os._exit(1)
    with open(folder / "asked", "a") as asked:
        print(request["nm_id"], request["source"], file=asked)
    return Reply(200, '{{"description": "From the info card"}}')

spark = build_session(
    {{
        "spark.master": "local[1,3]",
        "spark.sql.shuffle.partitions": "2",
        "spark.checkpoint.dir": str(folder / "shared"),
    }}
)
ids = spark.range(1, {IDS} + 1).toDF("nm_id")
fetch_responses(ids, folder / "log", Client(transport, max_concurrent=1, chains_per_batch={BATCH}))
"""


def test_worker_crash_refetches_less_than_one_batch_and_logs_each_response_once(
    tmp_path,
):
    command = [sys.executable, "-c", CRAWL_SCRIPT, tmp_path]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=300)

    request_counts = Counter((tmp_path / "asked").read_text().splitlines())
    assert (tmp_path / "died").exists() and len(request_counts) == 2 * IDS
    assert 0 < request_counts.total() - len(request_counts) < BATCH
    log_rows = pq.read_table(tmp_path / "log").to_pylist()
    assert sorted(f"{row['nm_id']} {row['source']}" for row in log_rows) == sorted(
        request_counts
    )
    assert len({row["response_id"] for row in log_rows}) == len(log_rows)
