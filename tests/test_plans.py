"""Physical-plan properties: pruning, pushdown, no Python in the hot path, bounded shuffles."""

import re

import pytest

from cadenza.operators import ingest
from cadenza.plans import catalogue_reports as reports
from cadenza.plans import corpus_jobs as jobs
from cadenza.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str):
    return [line for line in plan.splitlines() if "FileScan" in line]


def test_yearly_counts_reads_one_column_with_pushed_filter(spark, sf001):
    scans = _scans(_plan(reports.yearly_counts(spark, sf001)))
    assert len(scans) == 1
    assert "ReadSchema: struct<year:int>" in scans[0]
    assert "Not(EqualTo(year,0))" in scans[0]


def test_listing_queries_never_read_file_content(spark, sf001):
    for df in (jobs.scan_files(spark, sf001), jobs.pending_track_files(spark, sf001)):
        for scan in _scans(_plan(df)):
            assert "content" not in re.search(r"ReadSchema: (\S+)", scan).group(1)


def test_as_of_filter_reaches_the_scan(spark, sf001):
    scans = _scans(_plan(reports.catalogue_as_of(spark, sf001)))
    assert any("LessThanOrEqual(ingested_at" in s for s in scans)


@pytest.mark.parametrize("name", ["yearly_means", "yearly_mean_correlations", "top_term_pairs",
                                  "term_pair_counts", "column_quality_report",
                                  "artist_attribute_conflicts", "latest_song_versions",
                                  "track_feature_correlations", "duration_five_numbers"])
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(getattr(reports, name)(spark, sf001))
    assert "EvalPython" not in plan and "MapInPandas" not in plan and "PythonUDF" not in plan


def test_decoding_runs_on_the_jvm_and_parses_once(spark, sf001):
    plan = _plan(jobs.undecodable_files(spark, sf001))
    assert "EvalPython" not in plan and "MapInPandas" not in plan
    # One top-level parse plus one per group; the reason filter must not copy them.
    assert plan.count("from_json(") <= 4 * 2


def test_group_means_use_partial_aggregation(spark, sf001):
    plan = _plan(reports.yearly_means(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert len(re.findall(r"HashAggregate\(keys=\[year#\d+\], functions=\[partial_", plan)) == 1


def test_exact_quartiles_never_use_a_per_group_percentile_buffer(spark, sf001):
    for name in ("duration_five_numbers", "duration_five_numbers_skip_nan", "measure_quartiles_by_year"):
        plan = _plan(getattr(reports, name)(spark, sf001))
        assert "percentile(" not in plan and "Percentile" not in plan, name


def test_top_pairs_plan_is_lean(spark, sf001):
    df = reports.top_pairs_from_songs(reports.tables.songs(spark, sf001))
    df.collect()
    plan = _plan(df)
    assert "TakeOrderedAndProject(limit=50" in plan
    assert "ReusedExchange" in plan
    assert "partial_collect_set" in plan and "partial_count" in plan
    final = plan.split("== Initial Plan ==")[0]
    # Two shuffles: by artist for the tag sets, by pair for the counts (the total reuses the latter).
    assert len(re.findall(r"\+- Exchange hashpartitioning", final)) == 2


def test_pending_files_limit_the_scan_of_contents(spark, sf001):
    files = tables.track_files(spark, sf001)
    pending = ingest.pending_files(files, tables.ingest_ledger(spark, sf001)).select("path", "modification_time", "length")
    found = ingest.pending_contents(files, pending)
    assert found.count() == pending.count() > 0
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    try:
        scan = next(x for x in _scans(_plan(found.select("*"))) if "content:binary" in x)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(modification_time" in scan and "LessThanOrEqual(modification_time" in scan
    assert ingest.pending_contents(files, pending.limit(0)).count() == 0
