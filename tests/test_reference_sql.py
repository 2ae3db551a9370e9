"""Every job with a reference statement equals it as a multiset (sf0.01 and the odd copy)."""

import os

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from dexlens import jobs
from dexlens.reference_sql import QUERIES, query_sql

WALL_CLOCK = {"inserted_at", "updated_at"}


def _check(spark, folder, name, **params):
    df = getattr(jobs, name)(spark, folder, **params)
    cols = [c for c in df.columns if c not in WALL_CLOCK]
    got = rows_of_spark(df, cols)
    want = rows_of_duck(duck(folder), query_sql(name, **params), cols)
    extra, missing = diff(got, want)
    assert not extra and not missing, (name, list(extra.items())[:3], list(missing.items())[:3])
    return len(got)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference(spark, small, name):
    _check(spark, small, name)


ODD_QUERIES = ["index_messages", "rejected_records", "exchange_events", "sync_events", "register_pools",
               "duplicate_delivery_report", "token_metadata_drift", "pool_roots"]


@pytest.mark.parametrize("name", ODD_QUERIES)
def test_matches_reference_on_odd_rows(spark, data_dir, name):
    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd copy of the tables")
    _check(spark, odd, name)

