"""Data quality checks that a product record must pass to be loaded."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_non_zero(column: str) -> Column:
    """Check that a number is neither null nor 0. Negative numbers pass. Never returns null."""
    return F.coalesce(column, F.lit(0)) != 0


def has_min_length(column: str, min_length: int) -> Column:
    """Check that an untrimmed string has at least ``min_length`` code points. Never returns null."""
    return F.coalesce(F.length(column), F.lit(-1)) >= min_length


@dataclass(frozen=True)
class QualityGate:
    """Require a non-zero id and price, and a name and description of a minimum length."""

    min_name_length: int = 3
    min_description_length: int = 10

    def fault(self) -> Column:
        """Return the error code of the first failed check, or null if all checks pass."""
        return (
            F.when(~is_non_zero("id"), "bad_id")
            .when(~is_non_zero("price"), "bad_price")
            .when(~has_min_length("name", self.min_name_length), "bad_name")
            .when(
                ~has_min_length("description", self.min_description_length),
                "bad_description",
            )
        )


DEFAULT_GATE = QualityGate()
GATE_ERRORS = ("bad_id", "bad_price", "bad_name", "bad_description")
