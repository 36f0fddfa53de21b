"""Results do not depend on how many shuffle partitions Spark uses."""

import pytest

from cadenza.plans import catalogue_reports as reports
from tests.compare import assert_same, rows_of

NAMES = ["duration_five_numbers", "measure_quartiles_by_year", "top_term_pairs",
         "yearly_mean_correlations", "latest_song_versions", "term_pair_counts",
         "artist_attribute_conflicts", "fit_year_gd", "year_model_evaluation"]


@pytest.mark.parametrize("name", NAMES)
def test_same_result_with_one_or_many_partitions(spark, sf001, name):
    fn = getattr(reports, name)
    saved = spark.conf.get("spark.sql.shuffle.partitions")
    saved_aqe = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of(fn(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        many = rows_of(fn(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", saved)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", saved_aqe)
    assert_same(*one, *many, rel=1e-9, abs_tol=1e-9)
