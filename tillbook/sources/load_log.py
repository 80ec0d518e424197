"""Track the loads a job has processed. The log is part of its commit, with one entry per load."""

from collections.abc import Collection
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from tillbook.sources.store import TableStore


class LoadBatch(NamedTuple):
    """A batch of complete loads from one source, with their sorted timestamps."""

    rows: DataFrame
    times: list[datetime]


def is_in_loads(load_times: Collection[datetime]) -> Column:
    """Return a predicate matching the given loads, using literals to allow predicate pushdown."""
    literals = ", ".join(f"TIMESTAMP_NTZ '{ts.isoformat()}'" for ts in load_times)
    return expr(f"load_at IN ({literals})") if load_times else lit(False)


def get_logged_load_times(store: TableStore, log_name: str) -> list[datetime]:
    return [datetime.fromisoformat(ts) for ts in store.notes.get(f"{log_name}_log", [])]


def add_to_log(
    store: TableStore, log_name: str, load_times: Collection[datetime]
) -> None:
    store.notes[f"{log_name}_log"] = [
        ts.isoformat()
        for ts in sorted({*get_logged_load_times(store, log_name), *load_times})
    ]


def register_new_loads(
    store: TableStore, log_name: str, incoming_df: DataFrame
) -> LoadBatch:
    """Log and return the new loads. Only `load_at` is read for loads that are already logged."""
    load_times = {ts for (ts,) in incoming_df.select("load_at").distinct().collect()}
    if None in load_times:
        raise ValueError(f"{log_name}: every row needs a load_at")
    new_load_times = sorted(
        load_times.difference(get_logged_load_times(store, log_name))
    )
    add_to_log(store, log_name, new_load_times)
    return LoadBatch(incoming_df.filter(is_in_loads(new_load_times)), new_load_times)
