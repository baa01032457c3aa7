"""Helpers that compare jobs with reference SQL over the test tables."""

import os

import duckdb

TABLES = ("businesses", "users", "reviews", "review_updates", "closures", "user_updates", "review_lines")


def data_dir(name: str) -> str:
    """A folder of test tables (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str):
    """A DuckDB connection with the folder's tables registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows(df):
    return [tuple(r) for r in df.collect()]


def same_multiset(a, b):
    key = lambda r: tuple((v is None, str(v)) for v in r)
    return sorted(a, key=key) == sorted(b, key=key)
