"""Assay formulas on small hand-made rows with known results."""

from __future__ import annotations

import math

import pytest
from conftest import sheet
from pyspark.sql import Row
from pyspark.sql import functions as F

from loam.assays.biomass import microbial_biomass
from loam.assays.carbon import carbonate_percent, organic_carbon
from loam.assays.extraction import hh_extraction_per_gram
from loam.assays.fractions import fraction_chemistry, pan_totals, particle_size, size_fraction_masses, soil_carbon_fractions
from loam.assays.moisture import beaker_hygroscopic, complete_moisture, core_moisture, loose_soil_moisture
from loam.assays.texture import texture_report
from loam.assays.water_holding import water_holding_capacity
from loam.functions.clean import ALL_HORIZONS, clean_horizon
from loam.plans.sample_table import (
    FINAL_COLUMNS,
    attach_cover,
    attach_sequencing,
    correct_and_normalise,
)
from loam.sources.sheets import clean_sheet


def close(a, b, rel=1e-9):
    return a is not None and math.isclose(a, b, rel_tol=rel)


def test_core_moisture_vector(spark):
    cores = sheet(spark, "moisture_cores", [dict(
        unique_ID=1, pedon_ID=1, location="x", rep=1, bag_weight=10.0, bag_wet_soil=140.0, tin_weight=5.0,
        tin_airdry_weight=107.0, tin_ovendry_weight=105.0,
    )])
    r = core_moisture(cores).collect()[0]
    assert close(r.mean_GWC, 0.3) and close(r.mean_HWC, 0.02)
    assert close(r.mean_db, 1.2575205381) and close(r.mean_VWC, 0.3772561614)


def test_core_moisture_zero_dry_mass_repeats_and_nan(spark):
    base = dict(unique_ID=2, pedon_ID=1, location="x", bag_weight=10.0, bag_wet_soil=140.0, tin_weight=5.0,
                tin_airdry_weight=107.0, tin_ovendry_weight=105.0)
    rows = [dict(base, rep=1), dict(base, rep=1),  # an exact repeat counts once
            dict(base, rep=2, tin_ovendry_weight=5.0),  # zero oven-dry mass: no GWC, HWC or VWC
            dict(base, rep=3, bag_wet_soil=float("nan"))]
    r = core_moisture(sheet(spark, "moisture_cores", rows)).collect()[0]
    assert r.n_rows == 3
    assert close(r.mean_GWC, 0.3)
    assert close(r.mean_db, (1.2575205381 * 2 + 0.0) / 3)


def test_complete_moisture_fills_from_loose_soil_only_on_a_clean_key(spark):
    cores = sheet(spark, "moisture_cores", [dict(unique_ID=1, pedon_ID=7, location="x", rep=1, bag_weight=1.0,
                                                 tin_weight=1.0, tin_ovendry_weight=11.0)])
    loose = sheet(spark, "loose_moisture", [dict(pedon_ID=7, horizon=" a ", location="y", soil_weight_wet=12.0,
                                                 soil_airdry_weight=10.5, soil_ovendry_weight=10.0)])
    reg = sheet(spark, "soil_samples", [dict(unique_ID=1, pedon_ID=7, horizon="a", location="x")])
    r = complete_moisture(core_moisture(cores), loose_soil_moisture(loose), reg).collect()[0]
    assert close(r.mean_GWC, 0.2) and close(r.mean_HWC, 0.05)
    assert r.mean_VWC is None


def test_carbonate_and_organic_carbon_vectors(spark):
    carb = carbonate_percent(sheet(spark, "carbonate_ph", [dict(unique_ID=1, pedon_ID=1, horizon="a", rep=1,
                                                                  mg_IC_g_soil_zero=34.58790555, pH=8.0)]))
    assert close(carb.collect()[0].percent_carbonate, 28.82260187992619)
    bulk = sheet(spark, "bulk_cn", [dict(unique_ID=1, pedon_ID=1, horizon="a", rep=1, soil_weight_mg=1.0, percent_C=11.27),
                                    dict(unique_ID=2, pedon_ID=1, horizon="c", rep=1, soil_weight_mg=1.0, percent_C=0.58)])
    rows = {r.unique_ID: r for r in organic_carbon(bulk, carb).collect()}
    assert close(rows[1].SOC, 7.811209445)
    assert close(rows[2].SOC, 0.58) and rows[2].pH is None and rows[2].percent_carbonate is None
    assert rows[2].mg_IC_g_soil_zero == 0.0


def test_size_fraction_and_extraction_vectors(spark):
    sf = sheet(spark, "size_fractions", [dict(unique_ID=1, pedon_ID=1, horizon="a", rep=1, soil_weight_g=8.102,
                                              sand_pom_pan_weight_g=6.858, sand_and_POM_and_pan_weight_g=9.2,
                                              pan_SC1_weight_g=11.873, pan_and_SC1_weight_g=17.794,
                                              total_sc_pan_g=11.873, total_sc_and_pan_g=17.794)])
    assert close(size_fraction_masses(sf).collect()[0].recovery_percent, 101.98716366329303)
    hh = sheet(spark, "hh_extraction", [dict(lab_id=1, unique_ID=1, npoc_ppm=45.1, toc_dilution=4.0, Fe_ppm=20.31,
                                             soil_weight_g=0.5103, rep=1)])
    r = hh_extraction_per_gram(hh).collect()[0]
    assert close(r.HH_DOC_mg_g, 3.5351753870272393) and close(r.Fe_mg_g, 3.980011757789536)
    assert r.Al_mg_g is None and r.Fe_plus_Al is None


def test_pan_totals_missing_second_pan_counts_zero(spark):
    sf = sheet(spark, "size_fractions", [
        dict(unique_ID=1, rep=1, pedon_ID=1, horizon="a", sand_pom_pan_weight_g=1.0, pan_SC1_weight_g=2.0,
             pan_and_SC1_weight_g=5.0, total_sc_pan_g=2.0, total_sc_and_pan_g=9.0),
        dict(unique_ID=2, rep=1, pedon_ID=1, horizon="a", sand_pom_pan_weight_g=1.0, pan_SC1_weight_g=2.0,
             pan_SC2_weight_g=1.0, pan_and_SC1_weight_g=5.0, pan_and_SC2_weight_g=2.0),
    ])
    rows = {r.unique_ID: r for r in pan_totals(sf).collect()}
    assert rows[1].total_sc_pan_calc == 2.0 and rows[1].mismatch is True
    assert rows[2].total_sc_and_pan_calc == 7.0 and rows[2].mismatch is False


def test_biomass_is_a_difference_of_means(spark):
    toc = sheet(spark, "toc_extracts", [
        dict(unique_ID=1, pedon_ID=1, horizon="a", rep=1, NPOC=10.0, unfum_weight=10.0, fum_NPOC=50.0, fum_weight=10.0),
        dict(unique_ID=1, pedon_ID=1, horizon="a", rep=2, NPOC=12.0, unfum_weight=10.0, fum_weight=10.0),
    ])
    r = microbial_biomass(toc).collect()[0]
    assert close(r.mean_DOC_wet, 0.055) and close(r.mean_MBC_mg_g_wet, 0.195)


def test_dry_weight_correction_vector(spark):
    cols = ["mean_GWC", "mean_HWC", "SOC", "mean_DOC_wet"]
    df = spark.createDataFrame([(0.25, 0.02, 2.0, 0.0408)], cols)
    for c in FINAL_COLUMNS + ["percent_carbonate", "HH_DOC_mg_g", "Fe_mg_g", "Al_mg_g", "Fe_plus_Al",
                              "mean_DN_wet", "mean_MBC_mg_g_wet", "mean_MBN_mg_g_wet"]:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("double"))
    r = correct_and_normalise(df).collect()[0]
    assert close(r.SOC, 2.04) and close(r.DOC, 0.051) and close(r.DOC_C, 2.5)


def test_beaker_hygroscopic_vector(spark):
    weights = dict(beaker_weight_g=29.182, beaker_airdry_g=34.87, beaker_oven_dry_g=34.059)
    df = sheet(spark, "beaker_moisture", [
        dict(unique_ID=1, **weights), dict(unique_ID=1, **weights),
        dict(unique_ID=2, beaker_weight_g=10.0, beaker_airdry_g=16.0, beaker_oven_dry_g=15.0),
        dict(unique_ID=2, beaker_weight_g=10.0, beaker_airdry_g=14.4, beaker_oven_dry_g=14.0),
        dict(unique_ID=2, beaker_weight_g=10.0, beaker_airdry_g=14.4, beaker_oven_dry_g=10.0),
    ])
    got = {r.unique_ID: r for r in beaker_hygroscopic(df).collect()}
    assert close(got[1].beaker_HWC, 0.1662907525) and got[1].n_beakers == 1
    assert close(got[2].beaker_HWC, 0.15) and got[2].n_beakers == 2


def test_resent_texture_reports_count_once(spark):
    # Made-up report rows: a units row, a blank row, and the same report again under another name.
    def report(name, silt):
        return [dict(report_file=name, texture_class="Class", sand="(%)", silt="(%)", clay="(%)"), dict(report_file=name),
                dict(report_file=name, lab_id=5, unique_ID=7, date_received="08/28/2019", sand=" 40.5 ", silt=silt, clay="9.5"),
                dict(report_file=name, lab_id=6, unique_ID=7, date_received="08/28/2019", sand="n/d", silt="1", clay=None)]

    rows = report("b.csv", "50") + report("a.csv", "50") + report("c.csv", "51") + report("c.csv", "51")
    got = sorted(texture_report(clean_sheet(sheet(spark, "texture_reports", rows), "texture_reports")).collect())
    assert [(r.report_file, r.lab_id, r.sand, r.silt_clay, r.n_sent) for r in got] == [
        ("a.csv", 5, 40.5, 59.5, 2), ("a.csv", 6, None, None, 2), ("c.csv", 5, 40.5, 60.5, 1), ("c.csv", 6, None, None, 1)]
    assert str(got[0].date_received) == "2019-08-28"


def test_water_holding_capacity_per_horizon(spark):
    rows = [dict(incubation_group="g", jar_ID=i, pedon_id=p, horizon=h, WHC=w)
            for i, (p, h, w) in enumerate([(1, "a", 0.4), (1, "a", 0.6), (1, "a", None), (1, None, 0.3), (None, None, 0.9), (2, "c", None)])]
    got = {(r.pedon_ID, r.horizon): (r.WHC, r.n_jars) for r in water_holding_capacity(sheet(spark, "incubation_jars", rows)).collect()}
    assert got == {(1, "a"): (0.5, 2), (1, None): (0.3, 1), (2, "c"): (None, 0)}


def test_carbon_fractions_share_a_pedon(spark):
    samples = sheet(spark, "soil_samples", [dict(unique_ID=i, pedon_ID=3, horizon=h) for i, h in ((1, "a"), (2, "a"), (3, "e"))])
    masses = spark.createDataFrame([(1, 0.5, 0.4), (1, 0.7, 0.4), (2, None, 0.5)], "unique_ID long, relative_coarse_fraction double, relative_fine_fraction double")
    chemistry = spark.createDataFrame([(3, "a", 1.0, 3.0), (3, "e", 1.0, 1.0)], "pedon_ID long, horizon string, C_sand_pom double, C_silt_clay double")
    bulk = sheet(spark, "bulk_cn", [dict(unique_ID=1, percent_C=2.0), dict(unique_ID=1, percent_C=2.0), dict(unique_ID=2, percent_C=0.0)])
    got = {r.unique_ID: r for r in soil_carbon_fractions(samples, masses, chemistry, bulk).collect()}
    assert got.keys() == {1, 2}
    assert close(got[1].sand_pom_C, 0.6) and close(got[1].mineral_share, 1.2 / 1.8) and close(got[1].carbon_recovery_percent, 90.0)
    assert got[2].sand_pom_C is None and close(got[2].silt_clay_C, 1.5) and got[2].mineral_share is None


def test_fraction_chemistry_clamps_carbon_and_spreads(spark):
    rows = [Row(sample_ID="s1", soil=3, horizon="a", fraction="sand_pom", C=-0.2, N=0.1, delta15N=1.0, delta13C=-25.0),
            Row(sample_ID="s2", soil=3, horizon="a", fraction="silt_clay", C=2.0, N=0.2, delta15N=2.0, delta13C=-24.0)]
    r = fraction_chemistry(spark.createDataFrame(rows)).collect()[0]
    assert r.pedon_ID == 3 and r.C_sand_pom == 0.0 and r.C_silt_clay == 2.0 and r.N_silt_clay == 0.2


def _incubation(spark):
    readings = sheet(spark, "jar_readings", [
        dict(incubation_group="g", jar_ID=1, day_0_5=2.0, day_1_5=3.0),
        dict(incubation_group="g", jar_ID=2, day_0_5=4.0, day_1_5=None),
        dict(incubation_group="g", jar_ID=3, day_0_5=-1.0, day_1_5=6.0),
    ])
    jars = sheet(spark, "incubation_jars", [
        dict(incubation_group="g", jar_ID=j, unique_ID=9, pedon_id=1, horizon="a", rep=j, soil_c=0.5, soil_g=10.0,
             qorpak_g=1.0, qorpak_soil_g=11.0) for j in (1, 2, 3)
    ])
    return readings, jars


@pytest.mark.parametrize("text,levels,expected", [(" a ", None, "a"), ("A", None, None), ("a/b", None, None),
                                                 ("litter ", None, "litter"), ("b", ("a", "c", "o"), None)])
def test_horizon_cleaning(spark, text, levels, expected):
    df = spark.createDataFrame([(text,)], "h string")
    assert df.select(clean_horizon("h", levels or ALL_HORIZONS).alias("h")).collect()[0].h == expected


def test_particle_size_attaches_sample_ids(spark):
    texture = spark.createDataFrame([(1, 7, "a", "loam", 40.0, 40.0, 20.0), (2, 8, "c", "sand", 90.0, 5.0, 5.0)],
                                    "sample_num long, pedon_ID long, horizon string, texture_class string, "
                                    "sand double, silt double, clay double")
    reg = sheet(spark, "soil_samples", [dict(unique_ID=70, pedon_ID=7, horizon="a", location="x")])
    got = sorted((r.unique_ID or 0, r.pedon_ID, r.texture_class) for r in particle_size(texture, reg).collect())
    assert got == [(0, 8, "sand"), (70, 7, "loam")]


def test_sequencing_and_cover_helpers(spark):
    table = spark.createDataFrame([(1, 7, "a", 0.5), (2, 7, "c", None), (3, 8, "a", 1.0)],
                                  "unique_ID long, pedon_ID long, horizon string, bare_ground_pct double")
    # Made-up sequencing sheet: pedon ids stored as text, one not a number.
    omics = spark.createDataFrame([("SQ1", "7", " a "), ("SQ2", "x8", "a")], "seqID string, pedon_ID string, horizon string")
    seq = attach_sequencing(table, omics)
    assert seq.columns[0] == "seqID"
    assert sorted((r.unique_ID, r.seqID) for r in seq.collect()) == [(1, "SQ1"), (2, None), (3, None)]
    cover = spark.createDataFrame([(7, 20.0, 0.9)], "pedon_ID long, bare_ground_pct double, plant_cover_pct double")
    got = {r.unique_ID: r for r in attach_cover(table, cover).collect()}
    assert got[1].bare_ground_pct == 0.5 and got[2].bare_ground_pct is None and got[2].plant_cover_pct == 0.9
    assert got[3].plant_cover_pct is None
