"""Order-insensitive comparison of Spark and DuckDB results."""

from collections import Counter
from decimal import Decimal

import duckdb


def norm(v):
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v == v else "NaN"
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def spark_rows(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def duckdb_rows(sql, root, tables=("listings", "valuations", "fin_ratios", "scorecards", "feed_lines")):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return Counter(tuple(norm(v) for v in r) for r in con.execute(sql).fetchall())
