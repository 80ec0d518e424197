"""Helpers for inspecting a job's physical plans, including those of intermediate writes."""

import io
import re
from contextlib import contextmanager, redirect_stdout
from threading import Lock

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tillbook.retail import LINE_KEY

_STDOUT_LOCK = Lock()
_SHUFFLE_PATTERN = r"Exchange hashpartitioning\((.*), \d+\), "


def get_query_plan(df):
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def recorded_plans():
    """Capture the physical plan of every DataFrame written within the context."""
    plans, original_write = [], DataFrame.write.fget

    def record_write(df):
        plans.append(get_query_plan(df))
        return original_write(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "write", property(record_write))
        yield plans


def get_shuffle_keys(plan, suffix_pattern=""):
    """Return the partitioning columns of each hash shuffle in the plan."""
    matches = re.findall(_SHUFFLE_PATTERN + suffix_pattern, plan)
    return [tuple(re.findall(r"(\w+)#", keys)) for keys in matches]


def assert_lines_are_repartitioned(plans):
    """Assert that line items are explicitly repartitioned, with no map-side hash aggregation."""
    plan = "\n".join(plans)
    partial_agg_keys = get_shuffle_keys(plan, r"ENSURE_REQUIREMENTS.*\n.*HashAggregate")
    assert not [keys for keys in partial_agg_keys if set(LINE_KEY) <= set(keys)]
    assert LINE_KEY in get_shuffle_keys(plan, "REPARTITION")
