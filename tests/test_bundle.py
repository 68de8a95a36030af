"""Whole-request outputs: exact round trips of the export and of the dashboard records."""

from __future__ import annotations

from pyspark.sql import functions as F

from innsight.plans import behaviour, benchmarks, bundle, market
from innsight.scope import Scope
from innsight.sources import sinks
from tests.conftest import same_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_export_round_trips_and_isolates_failures(spark, sf_dir, tmp_path):
    def broken(spark, source, scope=None):
        raise RuntimeError("this dataset cannot be built")

    chosen = {
        "regional_monthly": benchmarks.regional_monthly,
        "otb_trends": market.otb_trends,
        "broken": broken,
        "lead_time_distribution": behaviour.lead_time_distribution,
    }
    out = str(tmp_path / "bundle")
    manifest = {r.dataset: (r.rows, r.status) for r in bundle.export_bundle(spark, sf_dir, out, datasets=chosen).collect()}
    assert manifest["broken"] == (None, "failed")
    for name in ("regional_monthly", "otb_trends", "lead_time_distribution"):
        expected = chosen[name](spark, sf_dir)
        assert manifest[name] == (expected.count(), "ok")
        back = sinks.read_json(spark, f"{out}/json/{name}", expected)
        assert same_rows(_rows(back), _rows(expected)) is None
        csv = spark.read.option("header", "true").schema(expected.schema).csv(f"{out}/csv/{name}")
        assert same_rows(_rows(csv), _rows(expected)) is None
    again = {r.dataset: r.rows for r in bundle.export_bundle(spark, sf_dir, out, datasets=chosen).collect()}
    assert again["otb_trends"] == manifest["otb_trends"][0]
    assert spark.read.text(f"{out}/json/otb_trends").count() == manifest["otb_trends"][0]


def test_json_keeps_explicit_nulls_and_iso_dates(spark, sf_dir, tmp_path):
    df = benchmarks.regional_monthly(spark, sf_dir).where(F.col("is_total"))
    sinks.write_json(df, str(tmp_path / "j"))
    line = spark.read.text(str(tmp_path / "j")).first().value
    assert '"region":null' in line
    assert '"month":"20' in line


def test_dashboard_records_round_trip(spark, sf_dir):
    served = bundle.dashboard_request_bundle(spark, sf_dir)
    names = {r.dataset for r in served.select("dataset").distinct().collect()}
    assert {"property_count", "market_kpis", "regional_annual", "online_checkin_split"} <= names
    for name, report in (("regional_annual", benchmarks.regional_annual), ("market_kpis", market.market_kpis)):
        expected = report(spark, sf_dir)
        records = served.where(F.col("dataset") == name).select(
            F.from_json("record", expected.schema).alias("r")
        ).select("r.*")
        assert same_rows(_rows(records), _rows(expected)) is None


def test_dashboard_gates_the_market_tab_on_cohort_size(spark, sf_dir):
    served = bundle.dashboard_request_bundle(spark, sf_dir, Scope(min_properties=10_000))
    names = {r.dataset for r in served.select("dataset").distinct().collect()}
    assert "property_count" in names and "regional_annual" in names
    assert not names & set(bundle.GATED_TAB)


def test_export_lists_the_forty_one_datasets():
    assert len(bundle.EXPORT_DATASETS) == 41
    assert list(bundle.EXPORT_DATASETS)[:3] == ["export_metadata", "property_count", "market_kpis"]
