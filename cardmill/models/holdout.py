"""Deterministic train/test split."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"

_TEST_SPLIT_MODULUS = 5


def role(key_col: str, is_labelled: Column, unlabelled_role: str) -> Column:
    """Assign labelled rows to train or test by key alone, so the split is stable across runs."""
    is_test = F.col(key_col) % _TEST_SPLIT_MODULUS == 0
    return F.when(~is_labelled, unlabelled_role).when(is_test, TEST).otherwise(TRAIN)
