"""Command line: run one job over a folder of lab sheets.

    python -m loam list
    python -m loam run sample_table /data/sheets --out /shared/loam [--show 20]

Sheets are Parquet files named ``<sheet>.parquet`` under the given folder.
Jobs that store tables write them under ``--out`` (or the session's
``loam.output.dir`` / ``spark.checkpoint.dir``).  Without ``--show`` the
result is written as Parquet to ``<out>/results/<job>``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from loam.analyzer import exports, measurements, run_biomass
from loam.assays import biomass, carbon, exchange, extraction, fractions, moisture, texture, water_holding
from loam.incubation import kinetics, respiration
from loam.plans import audit, correlations, dictionary, drivers, reconcile, reports, sample_table
from loam.sources.storage import output_path, write_stage

JOBS = {
    "core_moisture": moisture.core_moisture_job,
    "loose_soil_moisture": moisture.loose_soil_moisture_job,
    "complete_moisture": moisture.complete_moisture_job,
    "moisture_replicate_spread": moisture.moisture_replicate_spread_job,
    "carbonate_percent": carbon.carbonate_percent_job,
    "organic_carbon": carbon.organic_carbon_job,
    "size_fraction_masses": fractions.size_fraction_masses_job,
    "pan_totals": fractions.pan_totals_job,
    "beaker_hygroscopic": moisture.beaker_hygroscopic_job,
    "water_holding_capacity": water_holding.water_holding_capacity_job,
    "fraction_chemistry": fractions.fraction_chemistry_job,
    "soil_carbon_fractions": fractions.soil_carbon_fractions_job,
    "texture_report": texture.texture_report_job,
    "texture_fits": drivers.texture_fits_job,
    "respiration_drivers": drivers.respiration_drivers_job,
    "extract_reconciliation": reconcile.extract_reconciliation_job,
    "biomass_from_runs": run_biomass.biomass_from_runs_job,
    "property_correlations": correlations.property_correlations_job,
    "data_dictionary": dictionary.data_dictionary_job,
    "hh_extraction_per_gram": extraction.hh_extraction_per_gram_job,
    "microbial_biomass": biomass.microbial_biomass_job,
    "fumigated_extract": biomass.fumigated_extract_job,
    "extract_summary": biomass.extract_summary_job,
    "cation_exchange": exchange.cation_exchange_job,
    "cec_by_extract": exchange.cec_by_extract_job,
    "sample_table": sample_table.sample_table_job,
    "omics_table": sample_table.omics_table_job,
    "omics_csv_export": sample_table.omics_csv_export_job,
    "pedon_keyed_table": sample_table.pedon_keyed_table_job,
    "exploration_table": sample_table.exploration_table_job,
    "incubation_readings": respiration.incubation_readings_job,
    "jar_mineralization": respiration.jar_mineralization_job,
    "cumulative_respiration": respiration.cumulative_respiration_job,
    "respiration_summary": respiration.respiration_summary_job,
    "respiration_curves": respiration.respiration_curves_job,
    "error_bands": respiration.error_bands_job,
    "respiration_by_soil_order": respiration.respiration_by_soil_order_job,
    "incubation_audit": respiration.incubation_audit_job,
    "mineralization_kinetics_fit": kinetics.mineralization_kinetics_fit_job,
    "injection_mean": measurements.injection_mean_job,
    "run_blank_levels": measurements.run_blank_levels_job,
    "check_standard_recovery": measurements.check_standard_recovery_job,
    "monthly_analyzer_throughput": measurements.monthly_analyzer_throughput_job,
    "standard_drift_by_month": measurements.standard_drift_by_month_job,
    "analyzer_concentrations": measurements.analyzer_concentrations_job,
    "analyzer_late_rows": exports.analyzer_late_rows_job,
    "repeated_exports": exports.repeated_exports_job,
    "excluded_injection_rate": exports.excluded_injection_rate_job,
    "approx_distinct_samples_by_month": exports.approx_distinct_samples_by_month_job,
    "approx_median_conc_by_name": exports.approx_median_conc_by_name_job,
    "box_stats_tn_by_horizon": reports.box_stats_tn_by_horizon_job,
    "box_outliers_tn_by_horizon": reports.box_outliers_tn_by_horizon_job,
    "box_stats_ca_by_horizon_extract": reports.box_stats_ca_by_horizon_extract_job,
    "box_stats_hh_doc_c_by_order": reports.box_stats_hh_doc_c_by_order_job,
    "linear_fit_tn_on_mbc": reports.linear_fit_tn_on_mbc_job,
    "fit_band_tn_on_mbc": reports.fit_band_tn_on_mbc_job,
    "climate_gradient_fit": reports.climate_gradient_fit_job,
    "approx_quartiles_soc_by_order": reports.approx_quartiles_soc_by_order_job,
    "scatter_carbonate_ph": reports.scatter_carbonate_ph_job,
    "scatter_db_gwc": reports.scatter_db_gwc_job,
    "scatter_mbc_mbn": reports.scatter_mbc_mbn_job,
    "extractable_carbon_share": reports.extractable_carbon_share_job,
    "order_summary": reports.order_summary_job,
    "pedon_profile_contrast": reports.pedon_profile_contrast_job,
    "missing_measurements": reports.missing_measurements_job,
    "moisture_fill_sources": reports.moisture_fill_sources_job,
    "site_assay_completeness": reports.site_assay_completeness_job,
    "horizon_level_check": audit.horizon_level_check_job,
    "audit_samples": audit.audit_samples_job,
}


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="python -m loam")
    sub = p.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("sheets")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=0)
    args = p.parse_args(argv)
    if args.cmd == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = SparkSession.builder.appName(f"loam {args.job}").getOrCreate()
    if args.out:
        spark.conf.set("loam.output.dir", args.out)
    df = JOBS[args.job](spark, args.sheets)
    if args.show:
        df.show(args.show, truncate=False)
    else:
        write_stage(df, output_path(spark, f"results/{args.job}"))
    return 0


if __name__ == "__main__":
    sys.exit(main())
