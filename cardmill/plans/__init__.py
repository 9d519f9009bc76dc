"""Building blocks for query plans that stay parallel under heavy key skew."""
