"""Every query whose result SQL can state is compared with its equivalent SQL."""



import pytest

from gridlens import jobs
from gridlens.operators import names
from gridlens.plans import  plants, publish, quality, refresh, units
from gridlens.sources import paths, tables
from gridlens.streaming import ingest
from gridlens.streaming.source import page_stream

from .sqlcheck import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


def _copy(spark, folder, table):
    target = paths.scratch_path(spark, table)
    tables.write_table(tables.read_table(spark, f"{folder}/{table}.parquet", table), target, table)
    return target


def test_write_table_reads_back_the_same_rows(spark, folder, con):
    target = _copy(spark, folder, "unit_outages")
    tables.write_table(jobs.unit_table(spark, folder), target, "unit_outages")
    assert_same(tables.read_table(spark, target, "unit_outages"), con, refresh.WRITE_TABLE_SQL)
    assert sorted(n for n in paths.children(spark, target) if n.startswith("v")) == ["v000001", "v000002"]


def test_append_dedup_matches_equivalent_sql(spark, folder, con):
    target = _copy(spark, folder, "unit_outages")
    refresh.append_new_rows(jobs.typed_unit_records(spark, folder), target, "unit_outages")
    assert_same(tables.read_table(spark, target, "unit_outages"), con, refresh.APPEND_DEDUP_SQL)
    again = refresh.append_new_rows(jobs.typed_unit_records(spark, folder), target, "unit_outages")
    assert again.count() == 0
    assert_same(tables.read_table(spark, target, "unit_outages"), con, refresh.APPEND_DEDUP_SQL)


@pytest.mark.parametrize("table,sql", [("unit_outages", ingest.STREAM_REFRESH_UNITS_SQL),
                                       ("plant_outages", ingest.STREAM_REFRESH_PLANTS_SQL),
                                       ("national_outages", ingest.STREAM_REFRESH_NATIONAL_SQL)])
def test_stream_refresh_matches_equivalent_sql(spark, folder, con, table, sql):
    target = _copy(spark, folder, table)
    stream = page_stream(spark, folder, jobs.PAGE_FILES)
    ingest.stream_into_table(stream, target, table, f"{target}-checkpoint")
    assert_same(tables.read_table(spark, target, table), con, sql)
