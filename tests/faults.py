"""Context managers for fault injection and temporary Spark config overrides."""

from contextlib import contextmanager

import pytest

from tillbook.sources import files
from tillbook.sources.store import TableStore


@contextmanager
def crash_at_commit(when=lambda store: True, *, afterwards=False):
    """Inject and expect a crash just before (or after) the first commit that matches `when`."""
    original_commit = TableStore.commit

    def failing_commit(store, **metadata):
        if not when(store):
            return original_commit(store, **metadata)
        if afterwards:
            original_commit(store, **metadata)
        raise RuntimeError("simulated crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(TableStore, "commit", failing_commit)
        with pytest.raises(Exception, match="simulated crash"):
            yield


@contextmanager
def crash_at_export(table):
    """Inject and expect a crash when the job publishes the staged output of `table`."""
    original_reveal = files.reveal

    def failing_reveal(spark, source, target):
        if "/_drafts/" in source and target.endswith(f"/{table}"):
            raise RuntimeError("simulated crash")
        original_reveal(spark, source, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "reveal", failing_reveal)
        with pytest.raises(RuntimeError, match="simulated crash"):
            yield


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
