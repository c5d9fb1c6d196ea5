"""Run a equivalent SQL statement with DuckDB over the tables of a data folder and
compare its rows with a Spark result, ignoring row order."""

import datetime as dt
import math

import duckdb

TABLES = ["unit_outages", "plant_outages", "national_outages", "raw_unit_records",
          "raw_plant_records", "raw_national_records", "outage_pages"]


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.timestamp()
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def canon(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(spark_df, con, sql):
    got = canon(spark_df.collect())
    want = canon(con.execute(sql).fetchall())
    assert len(got) == len(want), f"{len(got)} rows, SQL gives {len(want)}"
    diff = set(got) ^ set(want)
    assert got == want, f"differing rows, e.g. {sorted(diff, key=repr)[:3]}"
