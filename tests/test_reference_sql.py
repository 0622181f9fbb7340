"""Queries whose result the reference SQL states, compared on the sf0.01 tables and on the odd tables
(nulls, repeated rows and repeated keys)."""

import math
import os

import duckdb
import pandas as pd
import pytest

from reviewscope.plans import analysis
from reviewscope.plans.reference_sql import ORACLES

TABLES = ["review_raw", "product_raw", "taxonomy_policy"]


def _duck(root, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return v.date()
    if isinstance(v, float):
        return round(v, 9)
    return v


def _rows(records, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in records), key=repr)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, data_dir, tables, name):
    root = os.path.join(data_dir, tables)
    got = getattr(analysis, name)(spark, root)
    cols = got.columns
    mine = _rows([r.asDict() for r in got.collect()], cols)
    ref = _duck(root, ORACLES[name])
    theirs = _rows(ref.to_dict("records"), cols)
    assert mine, "empty result matches trivially"
    assert mine == theirs
