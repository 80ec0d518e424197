"""Replay historical loads through an incremental job in batches, as in a backfill."""

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillbook.functions.dates import timestamp_ntz_literal
from tillbook.operators.rows import union_by_name


def iter_load_batches(
    tables: Sequence[DataFrame], runs: int
) -> Iterator[list[DataFrame]]:
    """Split the tables' `load_at` range into `runs` equal intervals and yield their loads in order."""
    if runs < 1:
        raise ValueError(f"runs must be at least 1, not {runs}")
    load_at = col("load_at")
    load_times = union_by_name(table.select(load_at) for table in tables)
    min_load_at, max_load_at = load_times.agg(F.min(load_at), F.max(load_at)).first()
    if min_load_at is None:
        min_load_at = max_load_at = datetime(1970, 1, 1)
    interval = (max_load_at - min_load_at) // runs + timedelta(microseconds=1)
    for run in range(runs):
        start, end = (
            timestamp_ntz_literal(min_load_at + interval * step)
            for step in (run, run + 1)
        )
        yield [table.filter((load_at >= start) & (load_at < end)) for table in tables]
