"""Helpers to compare Spark results with DuckDB or expected rows."""

import math

import duckdb
import pandas as pd

INPUT_TABLES = ("count_shards", "stage_records", "documents", "corpus_lines", "corpus_files")


def duckdb_frame(sql: str, tables_dir) -> pd.DataFrame:
    con = duckdb.connect()
    for name in INPUT_TABLES:
        path = f"{tables_dir}/{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normal(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NA or value is pd.NaT:
        return None
    if hasattr(value, "item"):
        return value.item()
    return value


def _sort_key(row):
    key = []
    for x in row:
        if x is None:
            key.append((1, ""))
        elif isinstance(x, float):
            key.append((0, f"{x:.6e}"))
        else:
            key.append((0, str(x)))
    return key


def rows_of(frame: pd.DataFrame, columns) -> list[tuple]:
    rows = [tuple(_normal(v) for v in row) for row in frame[list(columns)].itertuples(index=False)]
    return sorted(rows, key=_sort_key)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns, rel=1e-9, abs_=1e-12):
    a = rows_of(actual, columns)
    e = rows_of(expected, columns)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        for col, x, y in zip(columns, ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                assert (x is None) == (y is None), f"{col}: {ra} vs {re_}"
                if x is not None:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_), f"{col}: {ra} vs {re_}"
            else:
                assert x == y, f"{col}: {ra} vs {re_}"
