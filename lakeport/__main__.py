"""Command line: run lake jobs with spark-submit or python -m lakeport.

    python -m lakeport build-lake --source RAW_DIR --output LAKE_DIR [--overwrite]
    python -m lakeport run JOB --source RAW_DIR --output OUT_DIR
    python -m lakeport report REPORT --lake LAKE_DIR --output OUT_DIR
    python -m lakeport merge --source RAW_DIR --output STORE_DIR
    python -m lakeport refresh --source RAW_DIR --output FACT_DIR
    python -m lakeport stream KIND --landing DIR --output DIR --checkpoint DIR [--continuous]
    python -m lakeport list

``run`` writes a job's result as Parquet (the job must not exist there yet).
The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings (master, ``spark.checkpoint.dir``) come from spark-submit.
"""

import argparse
import sys

from lakeport.plans import (
    arrival_reports, code_lists, demographics, lake, merged_fact, port_places, profiling, stored_lake, travellers,
)

JOBS = {
    "weekly_arrivals": arrival_reports.weekly_arrivals,
    "monthly_arrivals_by_port": arrival_reports.monthly_arrivals_by_port,
    "arrivals_by_mode_and_purpose": arrival_reports.arrivals_by_mode_and_purpose,
    "stay_length_by_visa_type": arrival_reports.stay_length_by_visa_type,
    "overstay_records": arrival_reports.overstay_records,
    "departure_match_by_port": arrival_reports.departure_match_by_port,
    "visa_mix_by_country": arrival_reports.visa_mix_by_country,
    "age_bands_by_purpose": arrival_reports.age_bands_by_purpose,
    "gender_mix_by_port": arrival_reports.gender_mix_by_port,
    "daily_arrivals_calendar": arrival_reports.daily_arrivals_calendar,
    "arrivals_by_weekday": arrival_reports.arrivals_by_weekday,
    "top_flights": arrival_reports.top_flights,
    "port_mode_purpose_cube": arrival_reports.port_mode_purpose_cube,
    "rolling_7day_port_arrivals": arrival_reports.rolling_7day_port_arrivals,
    "week_over_week_port_change": arrival_reports.week_over_week_port_change,
    "monthly_residency_pivot": arrival_reports.monthly_residency_pivot,
    "busiest_period_by_port": arrival_reports.busiest_period_by_port,
    "arrivals_preview": arrival_reports.arrivals_preview,
    "arrivals_sample": arrival_reports.arrivals_sample,
    "arrivals_fill_strings": arrival_reports.arrivals_fill_strings,
    "approx_distinct_flights_by_port": arrival_reports.approx_distinct_flights_by_port,
    "approx_stay_quantiles_by_port": arrival_reports.approx_stay_quantiles_by_port,
    "approx_top_carriers": arrival_reports.approx_top_carriers,
    "arrival_volume_forecast": arrival_reports.arrival_volume_forecast,
    "arrivals_vs_demographics": demographics.arrivals_vs_demographics,
    "airline_origin_by_state": demographics.airline_origin_by_state,
    "state_demographics_rollup": demographics.state_demographics_rollup,
    "race_share_by_state": demographics.race_share_by_state,
    "airports_per_state": demographics.airports_per_state,
    "missing_profile": profiling.missing_profile_job,
    "distinct_value_counts": profiling.distinct_value_counts,
    "duplicate_row_count": profiling.duplicate_row_count,
    "table_profile": profiling.table_profile,
    "arrivals_duplicate_guard": profiling.arrivals_duplicate_guard,
    "city_total_consistency": profiling.city_total_consistency,
    "airport_coordinate_quality": profiling.airport_coordinate_quality,
    "late_record_report": profiling.late_record_report,
    "correction_history": profiling.correction_history,
    "approx_distinct_records_by_month": profiling.approx_distinct_records_by_month,
    "label_catalog": code_lists.label_catalog,
    "classify_codes": code_lists.classify_codes_job,
    "port_location": code_lists.port_location,
    "collapsed_port_resolution": code_lists.collapsed_port_resolution,
    "label_edition_diff": code_lists.label_edition_diff,
    "code_list_history": code_lists.code_list_history,
    "arrivals_decoded": code_lists.arrivals_decoded,
    "arrival_state_bucketed": code_lists.arrival_state_bucketed,
    "top_origin_countries": code_lists.top_origin_countries,
    "code_coverage_report": code_lists.code_coverage_report,
    "invalid_code_counts": code_lists.invalid_code_counts,
    "residency_country_iso": code_lists.residency_country_iso,
    "arrivals_by_port_state": code_lists.arrivals_by_port_state,
    "arrivals_quarantine": code_lists.arrivals_quarantine,
    "port_dimension": code_lists.port_dimension,
    "arrivals_by_state_and_month": code_lists.arrivals_by_state_and_month,
    "overstay_rate_by_country": arrival_reports.overstay_rate_by_country,
    "arrivals_by_citizenship_vs_residency": code_lists.arrivals_by_citizenship_vs_residency,
    "stay_length_by_port_and_purpose": arrival_reports.stay_length_by_port_and_purpose,
    "airport_table": lake.airport_table,
    "country_table": lake.country_table,
    "region_table": lake.region_table,
    "demographics_table": lake.demographics_table,
    "immigration_table": lake.immigration_table,
    "city_table": lake.city_table,
    "immigration_merge": merged_fact.immigration_merge,
    "fact_change_feed": merged_fact.fact_change_feed,
    "visitors_present_by_state": stored_lake.visitors_present_by_state,
    "lake_relationship_check": stored_lake.lake_relationship_check,
    "repeat_visitors_by_country": travellers.repeat_visitors_by_country,
    "busiest_month_by_port": travellers.busiest_month_by_port,
    "port_city_profile": port_places.port_city_profile,
    "port_state_race_composition": port_places.port_state_race_composition,
    "check_primary_key": lake.check_primary_key,
    "arrivals_ingest": lake.arrivals_ingest,
    "incremental_refresh": lake.incremental_refresh,
    "partitioned_fact_readback": lake.partitioned_fact_readback,
}


def parse(argv):
    p = argparse.ArgumentParser(prog="lakeport")
    sub = p.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build-lake", help="build, check and write the six lake tables")
    b.add_argument("--source", required=True)
    b.add_argument("--output", required=True)
    b.add_argument("--overwrite", action="store_true")
    r = sub.add_parser("run", help="run one job and write its result as Parquet")
    r.add_argument("job", choices=sorted(JOBS))
    r.add_argument("--source", required=True)
    r.add_argument("--output", required=True)
    q = sub.add_parser("report", help="run one report on a stored lake and write its result as Parquet")
    q.add_argument("report", choices=sorted(stored_lake.REPORTS))
    q.add_argument("--lake", required=True)
    q.add_argument("--output", required=True)
    m = sub.add_parser("merge", help="merge the file months present in the arrivals source into a stored fact")
    m.add_argument("--source", required=True)
    m.add_argument("--output", required=True)
    f = sub.add_parser("refresh", help="load or reload the file months present in the arrivals source")
    f.add_argument("--source", required=True)
    f.add_argument("--output", required=True)
    s = sub.add_parser("stream", help="run a stream job over a landing folder of monthly files")
    s.add_argument("kind", choices=["ingest", "latest", "port-days", "weekly"])
    s.add_argument("--landing", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
    sub.add_parser("list", help="list job names")
    return p.parse_args(argv)


def main(argv=None):
    args = parse(sys.argv[1:] if argv is None else argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"lakeport {args.command}").getOrCreate()
    if args.command == "build-lake":
        out = lake.build_lake(spark, lake.read_sources(spark, args.source), args.output,
                              mode="overwrite" if args.overwrite else "errorifexists")
        out.show(truncate=False)
    elif args.command == "run":
        JOBS[args.job](spark, args.source).write.mode("errorifexists").parquet(args.output)
    elif args.command == "report":
        stored_lake.REPORTS[args.report](spark, args.lake).write.mode("errorifexists").parquet(args.output)
    elif args.command == "merge":
        from lakeport.sources.raw import read_source
        merged_fact.merge_into_fact(spark, args.output, read_source(spark, args.source, "arrivals")).show(truncate=False)
    elif args.command == "refresh":
        from lakeport.sources.raw import read_source
        lake.refresh_months(read_source(spark, args.source, "arrivals"), args.output)
    else:
        from lakeport.streaming import arrivals as streams
        start = {"ingest": streams.ingest_stream, "latest": streams.latest_stream,
                 "port-days": streams.port_day_counts_stream, "weekly": streams.weekly_watermark_stream}[args.kind]
        start(spark, args.landing, args.output, args.checkpoint, available_now=not args.continuous).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
