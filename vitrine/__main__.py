"""Command line: run a batch job over a data folder and write its result.

    python -m vitrine query NAME --data DIR --out DIR   # any query, as Parquet
    python -m vitrine dashboard --data DIR --out DIR    # five chart topics, one folder each
    python -m vitrine ingest --data DIR --out DIR [--strict]
    python -m vitrine dashboard-stream --data DIR --out DIR [--trigger "10 seconds"]
    python -m vitrine dashboard-stream --bootstrap-servers HOST:PORT --out DIR
"""

from __future__ import annotations

import argparse

from vitrine.operators.charts import dashboard
from vitrine.plans import jobs
from vitrine.plans.publish import write_chart_topics, write_ingest
from vitrine.session import cluster_session
from vitrine.sources import event_source, read_event_log, read_wire_messages


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="vitrine")
    parser.add_argument("command", choices=["query", "dashboard", "ingest", "dashboard-stream"])
    parser.add_argument("name", nargs="?")
    parser.add_argument("--data", help="folder holding the clickstream tables")
    parser.add_argument("--bootstrap-servers", help="follow the live event topic (dashboard-stream)")
    parser.add_argument("--topic", default="log-data", help="event topic name")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--strict", action="store_true", help="fail on the first bad message")
    parser.add_argument("--trigger", default="10 seconds", help="micro-batch interval of the streams")
    parser.add_argument("--shuffle-partitions", type=int, default=None, help="initial shuffle width")
    args = parser.parse_args(argv)
    if not args.data and not (args.command == "dashboard-stream" and args.bootstrap_servers):
        parser.error("--data is required")
    spark = cluster_session(f"vitrine-{args.command}", args.shuffle_partitions)
    if args.command == "query":
        job = getattr(jobs, f"{args.name}_job", None)
        if job is None:
            parser.error(f"unknown query {args.name!r}")
        job(spark, args.data).write.mode("overwrite").parquet(args.out)
    elif args.command == "dashboard":
        write_chart_topics(dashboard(event_source(read_event_log(spark, args.data))), args.out)
    elif args.command == "ingest":
        write_ingest(read_wire_messages(spark, args.data), args.out, args.strict)
    else:
        from vitrine.streaming.app import start_dashboard_app

        queries = start_dashboard_app(
            spark,
            args.data,
            args.out,
            processing_time=args.trigger,
            bootstrap_servers=args.bootstrap_servers,
            topic=args.topic,
        )
        for query in queries:
            query.awaitTermination()


if __name__ == "__main__":
    main()
