"""Command line of the live rating job, for ``spark-submit``.

    spark-submit ratingflow/cli.py \\
        --kafka-servers broker:9092 --ratings-topic ratings --alert-topic alerts \\
        --catalog /data/movie_titles.csv --table-path /shared/rollup \\
        --checkpoint-root /shared/checkpoints --mode early \\
        --window-days 1 --min-count 2 --min-mean 2.0

Reads the ratings topic from its latest offset, keeps the keyed 30-day rollup
(in a Parquet keyed table, or a SQL table with ``--jdbc-url``), and publishes
alerts to the alert topic. The job ends when either query ends or fails.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from ratingflow.operators.catalog import scan_catalog
from ratingflow.operators.rollup import AlertPreset
from ratingflow.session import use_rocksdb_state, use_utc
from ratingflow.sources.files import read_catalog_file
from ratingflow.sources.topic import kafka_stream
from ratingflow.streaming import jobs
from ratingflow.streaming.sinks import JdbcRollupTable, KeyedRollupTable


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="ratingflow", description=__doc__.split("\n\n")[0])
    p.add_argument("--kafka-servers", required=True)
    p.add_argument("--ratings-topic", required=True)
    p.add_argument("--alert-topic", required=True)
    p.add_argument("--starting-offsets", default="latest")
    p.add_argument("--source-option", action="append", default=[], metavar="NAME=VALUE",
                   help="option of Spark's Kafka reader, such as minPartitions, maxOffsetsPerTrigger or kafka.group.id")
    p.add_argument("--catalog", required=True, help="headerless id,year,title CSV file")
    p.add_argument("--checkpoint-root", required=True,
                   help="shared folder; one checkpoint subfolder per query and mode")
    p.add_argument("--table-path", help="folder of the keyed rollup table")
    p.add_argument("--report-path", help="folder in which to keep the latest-results report (with --table-path)")
    p.add_argument("--jdbc-url", help="SQL database holding the keyed rollup table")
    p.add_argument("--jdbc-table", default="movie_ratings")
    p.add_argument("--jdbc-user", default=os.environ.get("RATINGFLOW_JDBC_USER"))
    p.add_argument("--jdbc-password", default=os.environ.get("RATINGFLOW_JDBC_PASSWORD"))
    p.add_argument("--mode", default=jobs.EARLY, help="early (revised totals) or final")
    p.add_argument("--window-days", type=int, default=1)
    p.add_argument("--min-count", type=int, default=2)
    p.add_argument("--min-mean", type=float, default=2.0)
    p.add_argument("--spark-ui", action="store_true", help="serve Spark's web UI")
    p.add_argument("--state-partitions", type=int, default=None,
                   help="state store partitions, fixed by the checkpoint at first start")
    return p


def settings(argv: list[str] | None = None) -> tuple[argparse.Namespace, AlertPreset]:
    """Parse and validate the arguments; a bad mode or window length is
    refused here, before any query starts."""
    args = parser().parse_args(argv)
    if args.window_days < 1:
        raise SystemExit("--window-days must be at least 1")
    preset = AlertPreset("alerts", args.window_days, args.min_count, args.min_mean)
    try:
        jobs.validate(args.mode, preset)
    except ValueError as error:
        raise SystemExit(str(error)) from error
    if not args.table_path and not args.jdbc_url:
        raise SystemExit("give --table-path or --jdbc-url for the rollup table")
    if args.report_path and args.jdbc_url:
        raise SystemExit("--report-path follows the table in --table-path, not one in a database")
    if any("=" not in option for option in args.source_option):
        raise SystemExit("--source-option is NAME=VALUE")
    return args, preset


def main(argv: list[str] | None = None) -> None:
    args, preset = settings(argv)
    spark = (SparkSession.builder.appName("ratingflow")
             .config("spark.ui.enabled", str(args.spark_ui).lower()).getOrCreate())
    use_utc(spark)
    use_rocksdb_state(spark)
    if args.jdbc_url:
        properties = {k: v for k, v in (("user", args.jdbc_user), ("password", args.jdbc_password))
                      if v}
        table = JdbcRollupTable(args.jdbc_url, args.jdbc_table, properties)
    else:
        table = KeyedRollupTable(args.table_path)
    messages = kafka_stream(spark, args.kafka_servers, args.ratings_topic,
                            starting_offsets=args.starting_offsets,
                            **dict(option.split("=", 1) for option in args.source_option))
    catalog = scan_catalog(read_catalog_file(spark, args.catalog))
    jobs.run_rating_engine(messages, catalog, table, args.checkpoint_root, args.mode, preset,
                           kafka_servers=args.kafka_servers, alert_topic=args.alert_topic,
                           partitions=args.state_partitions, report_path=args.report_path)


if __name__ == "__main__":
    main()
