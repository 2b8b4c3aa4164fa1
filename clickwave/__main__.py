"""Run one job over a folder of tables from the command line.

    python -m clickwave click_dashboard /data/tables --out /data/out/dashboard
    python -m clickwave word_count /data/tables --show 20

The result is written as Parquet with ``--out``, otherwise its first rows are
printed. Streams and stores keep their state under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from clickwave.plans import cells, clicks, fields, files, geo, names, text, visitors

JOBS = {
    name: getattr(module, name)
    for module, job_names in (
        (clicks, "parse_access_log clean_click_log click_dashboard total_clicks clicks_by_terminal "
                 "clicks_by_browser clicks_by_region clicks_by_day log_outcomes quarantined_lines "
                 "click_stats_stream click_counters_to_store counter_compaction"),
        (visitors, "article_ranking related_articles failing_urls visitor_sessions visitor_retention page_flow "
                   "client_peak_rates click_history visitor_profiles"),
        (fields, "split_fields message_values request_url url_type article_id terminal_type browser_enrich "
                 "time_to_epoch_ms time_to_compact time_to_day strict_casts ipv4_to_long string_predicates"),
        (geo, "src_ip_ranges_csv src_region_dim ip_range_regions ip_range_index geo_range_join null_defaults"),
        (text, "tokenize word_count trending_words event_bodies network_word_count file_word_count kafka_direct_word_count "
               "kafka_receiver_word_count kafka_message_count flume_push_word_count flume_pull_word_count "
               "sql_word_count_stream word_count_to_db stateful_word_count stream_custom_state src_socket "
               "src_file_stream src_kafka_direct src_kafka_group"),
        (names, "key_by_field blacklist_flag src_inline_table blacklist_stream"),
        (cells, "sink_cell_upsert sink_partition_writer"),
        (files, "src_mixed_encoding region_file_totals"),
    )
    for name in job_names.split()
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m clickwave", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables", help="folder holding one <table>.parquet per table")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"clickwave-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
