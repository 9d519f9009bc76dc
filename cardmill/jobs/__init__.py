"""End-to-end jobs that read input, run operators, write output and report results."""
