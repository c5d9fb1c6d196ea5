"""Every named job, bound to a folder of tables.

Each function takes a session and the folder holding the stored tables
(``unit_outages``, ``plant_outages``, ``national_outages``), the landed records
(``raw_unit_records``, ``raw_plant_records``, ``raw_national_records``) and the
landed response pages (``outage_pages``), each as ``<name>.parquet``, and returns
a DataFrame.  Parameters have the documented defaults.

Jobs that write tables write them under the session's shared folder
(``spark.checkpoint.dir``), in a new folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens import schemas
from gridlens.operators import browse, validate
from gridlens.operators.build import build_rows
from gridlens.operators.dedup import new_rows
from gridlens.operators.names import plant_names as _plant_names
from gridlens.plans import approx, audit, corrections, models, national, plants, publish, quality, refresh, shares, summaries, units
from gridlens.sources import pages as _pages
from gridlens.sources import paths, tables
from gridlens.streaming import monitors
from gridlens.streaming.source import page_stream

PAGE_FILES = "outage_pages*.parquet"


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def unit_table(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return tables.read_table(spark, _path(data_dir, "unit_outages"), schemas.UNIT, start, end)


def plant_table(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return tables.read_table(spark, _path(data_dir, "plant_outages"), schemas.PLANT, start, end)


def national_table(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return tables.read_table(spark, _path(data_dir, "national_outages"), schemas.NATIONAL, start, end)


def raw_records(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    grain = schemas.grain(dataset)
    return spark.read.schema(grain.raw_schema).parquet(_path(data_dir, schemas.RAW_TABLES[grain.dataset]))


def raw_all(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {ds: raw_records(spark, data_dir, ds) for ds in ("generator", "facility", "us")}


def landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.PAGES_SCHEMA).parquet(_path(data_dir, schemas.PAGES_TABLE))


# ---- the analyses of the dashboard -------------------------------------------------

MAX_LIMIT = 100


def _limit(limit):
    """``limit`` must be 1..100; None returns every row."""
    if limit is not None and not 1 <= int(limit) <= MAX_LIMIT:
        raise ValueError(f"limit must be between 1 and {MAX_LIMIT}")
    return limit


def _threshold(threshold):
    if not 0 <= float(threshold) <= 100:
        raise ValueError("threshold must be between 0 and 100")
    return float(threshold)


def _dates(*values):
    for v in values:
        if v is not None:
            tables._as_date(v)


def plant_summary(spark, data_dir, limit=10, start=None, end=None):
    _dates(start, end)
    return plants.plant_summary(plant_table(spark, data_dir, start, end), _limit(limit))


def monthly_avg(spark, data_dir, start=None, end=None):
    return plants.monthly_avg(plant_table(spark, data_dir, start, end))


def generator_failures(spark, data_dir, limit=10, start=None, end=None):
    return units.generator_failures(unit_table(spark, data_dir, start, end), plant_table(spark, data_dir),
                                    _limit(limit))


def longest_streak(spark, data_dir, limit=10, start=None, end=None):
    return units.longest_streak(unit_table(spark, data_dir, start, end), plant_table(spark, data_dir),
                                _limit(limit))


def generator_contribution(spark, data_dir, limit=10, start=None, end=None):
    return shares.generator_contribution(unit_table(spark, data_dir, start, end),
                                         plant_table(spark, data_dir, start, end), _limit(limit),
                                         names_from=plant_table(spark, data_dir))


def single_generator_outage(spark, data_dir, limit=10, start=None, end=None):
    return shares.single_generator_outage(unit_table(spark, data_dir, start, end),
                                          plant_table(spark, data_dir), _limit(limit))


def generator_capacity(spark, data_dir, limit=10, start=None, end=None):
    return units.generator_capacity(unit_table(spark, data_dir, start, end), plant_table(spark, data_dir),
                                    _limit(limit))


def national_by_month(spark, data_dir, start=None, end=None):
    return national.national_by_month(national_table(spark, data_dir, start, end))


def national_by_year(spark, data_dir, start=None, end=None):
    return national.national_by_year(national_table(spark, data_dir, start, end))


def contribution_by_date(spark, data_dir, date="2024-04-10"):
    if date is None:
        raise ValueError("contribution_by_date needs a date")
    _dates(date)
    return shares.contribution_by_date(plant_table(spark, data_dir, date, date),
                                       national_table(spark, data_dir, date, date), date)


def avg_contribution(spark, data_dir, limit=10, start=None, end=None):
    return shares.avg_contribution(plant_table(spark, data_dir, start, end),
                                   national_table(spark, data_dir, start, end), _limit(limit))


def peak_national_days(spark, data_dir, limit=10, start=None, end=None):
    return national.peak_national_days(national_table(spark, data_dir, start, end),
                                       plant_table(spark, data_dir, start, end), _limit(limit))


def spike_contributors(spark, data_dir, threshold=10.0, limit=10, start=None, end=None):
    return shares.spike_contributors(plant_table(spark, data_dir, start, end),
                                     national_table(spark, data_dir, start, end), _threshold(threshold),
                                     _limit(limit))


# ---- browsing and status ------------------------------------------------------------

def _table(spark, data_dir, name, start=None, end=None):
    grain = schemas.grain(name)
    return tables.read_table(spark, _path(data_dir, grain.table), grain, start, end), grain


def table_status(spark, data_dir):
    return tables.table_status(spark, tables.stored_paths(data_dir))


def last_period(spark, data_dir):
    return tables.mark_frame(spark, tables.stored_paths(data_dir))


def browse_page(spark, data_dir, table="plant_outages", start="2025-01-01", end="2025-03-31",
                facility="2600123", page=2, page_size=50):
    df, grain = _table(spark, data_dir, table, start, end)
    return browse.browse_page(df, grain, start, end, facility, page, page_size)


def page_counts(spark, data_dir, table="unit_outages", start="2024-06-01", end="2024-06-30",
                facility="2600123", page_size=100):
    df, grain = _table(spark, data_dir, table, start, end)
    return browse.page_counts(df, grain, start, end, facility, page_size)


def sort_by(spark, data_dir, table="plant_outages", column="facility", descending=True,
            page=1, page_size=100):
    df, grain = _table(spark, data_dir, table)
    return browse.sort_by(df, grain, column, descending, page, page_size)


def severity_band(spark, data_dir):
    return plants.severity_bands(plant_table(spark, data_dir))


def plant_names(spark, data_dir):
    return _plant_names(plant_table(spark, data_dir))


# ---- more plant, unit and national analyses -------------------------------------------

def plant_yearly_summary(spark, data_dir):
    return plants.plant_yearly_summary(plant_table(spark, data_dir))


def plant_longest_streak(spark, data_dir):
    return plants.plant_longest_streak(plant_table(spark, data_dir))


def severity_band_monthly(spark, data_dir):
    return plants.severity_band_monthly(plant_table(spark, data_dir))


def top_plants_per_month(spark, data_dir):
    return plants.top_plants_per_month(plant_table(spark, data_dir))


def plant_outage_anomalies(spark, data_dir):
    return plants.plant_outage_anomalies(plant_table(spark, data_dir))


def outage_episodes(spark, data_dir):
    return units.outage_episodes(unit_table(spark, data_dir))


def unit_monthly_avg(spark, data_dir):
    return units.unit_monthly_avg(unit_table(spark, data_dir))


def unit_availability(spark, data_dir):
    return units.unit_availability(unit_table(spark, data_dir))


def capacity_changes(spark, data_dir):
    return units.capacity_changes(unit_table(spark, data_dir))


def offline_units_per_day(spark, data_dir):
    return units.offline_units_per_day(unit_table(spark, data_dir))


def unit_share_by_date(spark, data_dir, date="2024-04-10"):
    return shares.unit_share_by_date(unit_table(spark, data_dir, date, date),
                                     plant_table(spark, data_dir, date, date), date)


def national_year_month(spark, data_dir):
    return national.national_year_month(national_table(spark, data_dir))


def national_yoy_change(spark, data_dir):
    return national.national_yoy_change(national_table(spark, data_dir))


def national_rolling_7d(spark, data_dir):
    return national.national_rolling_7d(national_table(spark, data_dir))


def peak_unit_days(spark, data_dir, limit=10):
    return national.peak_unit_days(national_table(spark, data_dir), unit_table(spark, data_dir), _limit(limit))


def spike_streaks(spark, data_dir, threshold=10.0):
    return national.spike_streaks(national_table(spark, data_dir), threshold)


# ---- data quality ---------------------------------------------------------------------

def unit_coverage(spark, data_dir):
    return quality.unit_coverage(unit_table(spark, data_dir))


def coverage_gaps(spark, data_dir):
    return quality.coverage_gaps(unit_table(spark, data_dir))


def duplicate_keys(spark, data_dir):
    return quality.duplicate_keys(unit_table(spark, data_dir))


def data_quality_profile(spark, data_dir):
    return quality.data_quality_profile({
        "unit_outages": unit_table(spark, data_dir),
        "plant_outages": plant_table(spark, data_dir),
        "national_outages": national_table(spark, data_dir),
    })


def orphan_units(spark, data_dir):
    return quality.orphan_units(unit_table(spark, data_dir), plant_table(spark, data_dir))


def name_history(spark, data_dir):
    return quality.name_history(plant_table(spark, data_dir))


def shared_names(spark, data_dir):
    return quality.shared_names(plant_table(spark, data_dir))


def unit_plant_reconciliation(spark, data_dir):
    return quality.unit_plant_reconciliation(unit_table(spark, data_dir), plant_table(spark, data_dir))


def plant_national_reconciliation(spark, data_dir):
    return quality.plant_national_reconciliation(plant_table(spark, data_dir), national_table(spark, data_dir))


# ---- landed records and pages ---------------------------------------------------------

def unnest_response(spark, data_dir):
    return _pages.unnest_response(landed_pages(spark, data_dir))


def paged_extract(spark, data_dir):
    return _pages.paged_extract(landed_pages(spark, data_dir))


def fetch_report(spark, data_dir):
    return quality.fetch_report(landed_pages(spark, data_dir))


def incomplete_runs(spark, data_dir):
    return _pages.incomplete_runs(landed_pages(spark, data_dir))


def validate_unit_records(spark, data_dir):
    return validate.validate_records(raw_records(spark, data_dir, "generator"), "generator")


def validate_plant_records(spark, data_dir):
    return validate.validate_records(raw_records(spark, data_dir, "facility"), "facility")


def validate_national_records(spark, data_dir):
    return validate.validate_records(raw_records(spark, data_dir, "us"), "us")


def rejection_report(spark, data_dir):
    return validate.rejection_report(raw_all(spark, data_dir))


def rejection_summary(spark, data_dir):
    return validate.rejection_summary(raw_all(spark, data_dir))


def raw_junk_values(spark, data_dir):
    return validate.raw_junk_values(raw_all(spark, data_dir))


def landing_lag_report(spark, data_dir):
    return validate.landing_lag_report(raw_records(spark, data_dir, "generator"))


def unit_landing_candidates(spark, data_dir):
    """Unit records of the landed pages that the raw unit landing lacks (nothing is appended)."""
    return refresh.extract_candidates(landed_pages(spark, data_dir),
                                      raw_records(spark, data_dir, "generator"), "generator")


# ---- jobs that write tables -------------------------------------------------------------

def _build(spark, data_dir, dataset):
    grain = schemas.grain(dataset)
    target = paths.scratch_path(spark, grain.table)
    return refresh.build_table(raw_records(spark, data_dir, dataset), grain, target)


def build_unit_table(spark, data_dir):
    return _build(spark, data_dir, "generator")


def build_plant_table(spark, data_dir):
    return _build(spark, data_dir, "facility")


def build_national_table(spark, data_dir):
    return _build(spark, data_dir, "us")


def build_all_tables(spark, data_dir):
    targets = {ds: paths.scratch_path(spark, schemas.grain(ds).table) for ds in ("facility", "generator", "us")}
    return refresh.build_all_tables(raw_all(spark, data_dir), targets)


def _refresh(spark, data_dir, table):
    target = paths.scratch_path(spark, table)
    refresh.refresh_table(spark, landed_pages(spark, data_dir), table, target, seed=_path(data_dir, table))
    return tables.read_table(spark, target, table)


def refresh_unit_outages(spark, data_dir):
    return _refresh(spark, data_dir, "unit_outages")


def refresh_plant_outages(spark, data_dir):
    return _refresh(spark, data_dir, "plant_outages")


def refresh_national_outages(spark, data_dir):
    return _refresh(spark, data_dir, "national_outages")


def refresh_all(spark, data_dir):
    names = ("plant_outages", "unit_outages", "national_outages")
    targets = {t: paths.scratch_path(spark, t) for t in names}
    seeds = {t: _path(data_dir, t) for t in names}
    return refresh.refresh_all(spark, landed_pages(spark, data_dir), targets, seeds)


def refresh_with_lookback(spark, data_dir):
    """Rows added to copies of the stored tables by a refresh that reads each mark day again."""
    names = ("plant_outages", "unit_outages", "national_outages")
    targets = {t: paths.scratch_path(spark, t) for t in names}
    seeds = {t: _path(data_dir, t) for t in names}
    report = refresh.refresh_all(spark, landed_pages(spark, data_dir), targets, seeds, lookback_days=1)
    marks = {r["table_name"]: r["mark_before"] for r in report.collect()}  # no row before them was added
    return tables.stacked({t: new_rows(tables.read_table(spark, targets[t], t, marks[t]), tables.read_table(spark, seeds[t], t, marks[t]))
                           for t in names})


def _answers(spark, stored: dict[str, str]):
    """Every dashboard analysis over the given tables, each as a function that answers it."""
    def read(name, *days):
        return tables.read_table(spark, stored[name], name, *days)

    unit, plant, nation = read("unit_outages"), read("plant_outages"), read("national_outages")
    last = tables.last_period(spark, stored["national_outages"], "national_outages") or "1970-01-01"  # a day without rows
    return {
        "plant_summary": lambda: plants.plant_summary(plant, 10),
        "monthly_avg": lambda: plants.monthly_avg(plant),
        "generator_failures": lambda: units.generator_failures(unit, plant, 10),
        "longest_streak": lambda: units.longest_streak(unit, plant, 10),
        "generator_contribution": lambda: shares.generator_contribution(unit, plant, 10),
        "single_generator_outage": lambda: shares.single_generator_outage(unit, plant, 10),
        "generator_capacity": lambda: units.generator_capacity(unit, plant, 10),
        "national_by_month": lambda: national.national_by_month(nation),
        "national_by_year": lambda: national.national_by_year(nation),
        "avg_contribution": lambda: shares.avg_contribution(plant, nation, 10),
        "peak_national_days": lambda: national.peak_national_days(nation, plant, 10),
        "spike_contributors": lambda: shares.spike_contributors(plant, nation, 10.0, 10),
        "contribution_by_date": lambda: shares.contribution_by_date(
            read("plant_outages", last, last), read("national_outages", last, last), last),
    }


def publish_dashboard(spark, data_dir, path=None):
    """Refresh copies of the stored tables, answer every dashboard analysis over them and publish the answers at ``path``.

    Returns all answers as one long table of measures. A failed analysis leaves the answers published before.
    """
    path = path or paths.scratch_path(spark, "dashboard")
    names = ("plant_outages", "unit_outages", "national_outages")
    targets = {t: paths.scratch_path(spark, t) for t in names}
    refresh.refresh_all(spark, landed_pages(spark, data_dir), targets, {t: _path(data_dir, t) for t in names})
    answers = _answers(spark, targets)
    publish.publish(spark, path, answers)
    return publish.measures({name: publish.published(spark, path, name) for name in answers})


def maintain_monthly_summaries(spark, data_dir):
    """Refresh copies of the stored tables together with their monthly summaries; returns the summaries."""
    targets = {t: paths.scratch_path(spark, t) for t in summaries.TABLES}
    return summaries.maintain_monthly_summaries(spark, landed_pages(spark, data_dir), targets,
                                                {t: _path(data_dir, t) for t in summaries.TABLES})


def publish_browse_pages(spark, data_dir, path=None):
    """Publish the unit table as numbered pages of 100 rows at ``path``; returns their index."""
    order = ["facility", "generator", "period", "capacity", "outage", "percentOutage"]
    return publish.publish_browse_pages(unit_table(spark, data_dir), order, path or paths.scratch_path(spark, "browse-pages"))


def audit_stored_history(spark, data_dir):
    return audit.audit_stored_history(spark, landed_pages(spark, data_dir), tables.stored_paths(data_dir))


def merge_corrections(spark, data_dir):
    """Copies of the stored tables in which the record landed last for a key has replaced its rows."""
    grains = [schemas.grain(d) for d in corrections.MERGE_ORDER]
    targets = {g.dataset: paths.scratch_path(spark, g.table) for g in grains}
    return corrections.merge_corrections(raw_all(spark, data_dir), targets, {g.dataset: _path(data_dir, g.table) for g in grains})


def unit_revision_history(spark, data_dir):
    return corrections.revision_history(raw_records(spark, data_dir, "generator"), landed_pages(spark, data_dir))


def batch_replay_refresh(spark, data_dir):
    target = paths.scratch_path(spark, "unit_outages_replay")
    return refresh.replay_batches(raw_records(spark, data_dir, "generator"), target)


def typed_unit_records(spark, data_dir):
    """Typed, de-duplicated unit rows built from the landed unit records (not written)."""
    return build_rows(raw_records(spark, data_dir, "generator"), "generator")


# ---- approximate and model-based analyses -----------------------------------------------

def approx_offline_units_monthly(spark, data_dir):
    return approx.offline_units_monthly(unit_table(spark, data_dir))


def approx_outage_percentiles(spark, data_dir):
    return approx.outage_percentiles(plant_table(spark, data_dir))


def approx_top_plants(spark, data_dir, top=10):
    return approx.top_plants(unit_table(spark, data_dir), top)


def outage_profile_clusters(spark, data_dir, k=4):
    return models.outage_profile_clusters(plant_table(spark, data_dir), k)


def unit_offline_forecast(spark, data_dir, holdout_days=90):
    return models.unit_offline_forecast(unit_table(spark, data_dir), holdout_days)


def national_outage_forecast(spark, data_dir, horizon=14):
    return models.national_outage_forecast(national_table(spark, data_dir), horizon)


# ---- streaming monitors over the landing folder ------------------------------------------

def _monitor(spark, data_dir, name, fn, **kw):
    out = paths.scratch_path(spark, name)
    stream = page_stream(spark, data_dir, PAGE_FILES)
    return fn(spark, stream, out, f"{out}-checkpoint", **kw)


def stream_spike_alerts(spark, data_dir, threshold=10.0):
    return _monitor(spark, data_dir, "spike_alerts", monitors.stream_spike_alerts, threshold=threshold)


def stream_offline_counts(spark, data_dir):
    return _monitor(spark, data_dir, "offline_counts", monitors.stream_offline_counts)


def stream_rejection_counts(spark, data_dir):
    return _monitor(spark, data_dir, "rejection_counts", monitors.stream_rejection_counts)
