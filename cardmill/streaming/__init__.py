"""Structured Streaming jobs that read files from landing directories.

Each function starts a query and returns it. By default the query processes the available files and
stops, which suits scheduled runs; with ``poll_every`` it keeps running. The checkpoint is stored
with the output, so calling the function again resumes from it. No job uses a watermark: late rows
are processed and ids never expire.
"""
