import math
from collections import Counter

import pytest

from cardmill.errors import ConfigurationError, InputError
from cardmill.functions.ids import MAX_PROBED_ID, MIN_PROBED_ID
from cardmill.jobs.id_files import check_id_file, generate_id_file
from cardmill.operators import ids
from cardmill.queries import crawling
from tests.support import (
    collect_column,
    make_df,
    read_folder_lines,
    collect_sorted_rows,
    settings,
)


def test_resolve_ids_from_strings(spark):
    expected = {
        "258368289": 258368289,
        "https://example.com/catalog/258368289/detail": 258368289,
        " 007 ": 7,
        "-5": 5,
        "item/0": 0,
        "/v2/catalog/123": 2,
        "0": None,
        "\N{NO-BREAK SPACE}000": None,
        "no digits": None,
        "\N{ARABIC-INDIC DIGIT ONE}": None,
        f"{2**63} or 5": None,
        "": None,
    }
    assert (
        dict(
            collect_sorted_rows(
                ids.resolve_ids(make_df(spark, "line string", zip(expected)))
            )
        )
        == expected
    )


def test_resolve_ids_from_numeric_columns(spark):
    df = make_df(spark, "whole int, fraction double", [(5, 5.0), (0, 1.0), (-1, None)])
    assert collect_column(ids.resolve_ids(df, "whole"), "nm_id") == [None, None, 5]
    assert collect_column(ids.resolve_ids(df, "fraction"), "nm_id") == [None] * 3


def test_route_ids(spark):
    expected = {
        -1: [9, 1, 2],
        0: [1, 2, 3],
        143: [1, 2, 3],
        144: [2, 1, 3],
        320: [3, 2, 1, 4],
        1234: [9, 8, 7, 6, 10],
        5000: [27, 32, 31, 30],
        6437: [31],
        7000: [32],
    }
    routed_df = ids.route_ids(
        make_df(spark, "nm_id long", [(v * 100_000 + 99_999,) for v in expected])
    )
    assert dict(collect_sorted_rows(routed_df, "vol", "hosts")) == expected


def test_route_ids_is_exact_for_max_long_and_accepts_custom_bounds(spark):
    routed_df = ids.route_ids(
        make_df(spark, "nm_id long", [(2**63 - 1,)]), bounds=[10, 20]
    )
    assert collect_sorted_rows(routed_df) == [
        (2**63 - 1, (2**63 - 1) // 10**5, (2**63 - 1) // 1000, 3, [3])
    ]


def test_generated_ids_are_uniform_and_match_output_file(spark, tmp_path):
    count = 20_000
    generated_ids = collect_column(
        generate_id_file(spark, count, tmp_path / "ids"), "nm_id"
    )
    assert sorted(map(int, read_folder_lines(tmp_path / "ids"))) == generated_ids
    range_size = MAX_PROBED_ID - MIN_PROBED_ID + 1
    bucket_counts = Counter(
        (value - MIN_PROBED_ID) * 10 // range_size for value in generated_ids
    )
    assert sorted(bucket_counts) == list(range(10))
    assert all(
        abs(size - count / 10) <= 1.5 * math.sqrt(count)
        for size in bucket_counts.values()
    )


def test_generated_ids_depend_on_seed_not_parallelism(spark):
    def generate_rows(seed, parallelism):
        with settings(
            spark, {"spark.sql.leafNodeDefaultParallelism": str(parallelism)}
        ):
            return collect_sorted_rows(ids.generate_ids(spark, 100, seed))

    assert (
        generate_rows(seed=1, parallelism=1)
        == generate_rows(seed=1, parallelism=7)
        != generate_rows(seed=2, parallelism=7)
    )
    assert set(
        collect_column(ids.generate_ids(spark, 100, low=3, high=5), "nm_id")
    ) == {3, 4, 5}


def test_generates_one_id_per_sample_line(spark, data_folder):
    tables_dir = data_folder / "sf0.001"
    line_count = spark.read.parquet(str(tables_dir / "id_lines.parquet")).count()
    assert collect_column(
        crawling.generate_id_file(spark, str(tables_dir)), "seq"
    ) == list(range(line_count))


@pytest.mark.parametrize(
    "encoding", ["utf-8", "utf-8-sig", "cp1251", "utf-16", "utf-16-be"]
)
def test_check_id_file(spark, tmp_path, encoding):
    lines = [
        "7",
        "",
        "\N{NO-BREAK SPACE}+007\r",
        "арт. 5",
        "-3",
        "0",
        " \t",
        "1.5",
        str(2**63),
    ]
    (tmp_path / "ids.txt").write_bytes("\n".join(lines).encode(encoding))

    result_df = check_id_file(
        spark, tmp_path / "ids.txt", tmp_path / "rejected", encoding
    )

    assert collect_sorted_rows(result_df) == [
        (1, 7, "first"),
        (3, 7, "repeat"),
        (4, None, "rejected"),
        (5, -3, "first"),
        (6, 0, "first"),
        (8, None, "rejected"),
        (9, None, "rejected"),
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "rejected"))
    assert collect_sorted_rows(rejected_df) == [
        (4, "арт. 5"),
        (8, "1.5"),
        (9, str(2**63)),
    ]


def test_check_id_file_raises_on_invalid_input(spark, tmp_path):
    (tmp_path / "blank.txt").write_text("\n \n")
    with pytest.raises(InputError, match="No ids"):
        check_id_file(spark, tmp_path / "blank.txt", tmp_path / "rejected")
    with pytest.raises(InputError, match="not found"):
        check_id_file(spark, tmp_path / "missing.txt", tmp_path / "rejected")
    with pytest.raises(ConfigurationError, match="Unknown encoding"):
        check_id_file(spark, tmp_path / "blank.txt", tmp_path / "rejected", "morse")
