"""Generate and validate the id files used as crawl input."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.operators.ids import generate_ids, classify_id_lines, parse_id_lines
from cardmill.sources.id_files import read_id_lines, write_id_list
from cardmill.sources.lines import UTF_8
from cardmill.sources.storage import PathLike
from cardmill.sources.tables import write_and_count

log = logging.getLogger(__name__)


def generate_id_file(
    spark: SparkSession,
    count: int,
    output: PathLike,
    seed: int = 0,
    *,
    one_file: bool = False
) -> DataFrame:
    """Overwrite ``output`` with ``count`` random candidate ids and return the generated ids."""
    ids_df = generate_ids(spark, count, seed)
    log.info(
        "Wrote %d ids to %s", write_id_list(ids_df, output, one_file=one_file), output
    )
    return ids_df


def read_id_list(
    spark: SparkSession,
    id_file: PathLike,
    quarantine_path: PathLike,
    encoding: str = UTF_8,
) -> DataFrame:
    """Read the non-blank lines of an id file as ``line_no`` and ``nm_id``, keeping duplicates.

    Non-integer lines get a null id and are also written to the table at ``quarantine_path``.
    """
    parsed_df = parse_id_lines(read_id_lines(spark, id_file, encoding))
    _, rejected_count = write_and_count(
        parsed_df.filter(F.isnull("nm_id")).drop("nm_id"), quarantine_path
    )
    if rejected_count:
        log.warning(
            "%d lines of %s are not integers; see %s",
            rejected_count,
            id_file,
            quarantine_path,
        )
    return parsed_df.drop("line")


def check_id_file(
    spark: SparkSession,
    id_file: PathLike,
    quarantine_path: PathLike,
    encoding: str = UTF_8,
) -> DataFrame:
    """Classify each line from :func:`read_id_list` as a first occurrence, duplicate or rejected."""
    return classify_id_lines(read_id_list(spark, id_file, quarantine_path, encoding))
