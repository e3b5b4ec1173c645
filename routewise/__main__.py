"""Command-line entry point: ``python -m routewise <job> ...``.

Jobs:

* ``publish``: publish CSV exports to a topic, each from the first of its locations that can be read;
* ``strict``: run the strict four-sink streaming job;
* ``total``: run the total micro-batch job into REST or JDBC tables;
* ``report``: write one batch report over a folder of exported tables.

Streaming jobs run until any sink stops, or with ``--once`` until the topic
is drained. Kafka is used when ``--bootstrap-servers`` is given; otherwise
``--topic-path`` names a folder of landed topic records.
"""

from __future__ import annotations

import argparse
import sys

from routewise.config import build_session
from routewise.sources.topic import MAX_OFFSETS_PER_TRIGGER


def _source(args):
    from routewise.sources.topic import TopicSource

    return TopicSource(
        path=args.topic_path,
        file_filter=args.topic_glob,
        bootstrap_servers=args.bootstrap_servers,
        topic=args.topic,
        max_offsets_per_trigger=args.max_offsets_per_trigger,
        seen_ranges=not getattr(args, "once", True),
    )


def _lookup(spark, args):
    from routewise.operators.lookup import CityLookup
    from routewise.sources.dictionary import load_dictionary

    keys = load_dictionary(spark, args.dictionary, fmt=args.dictionary_format, on_missing=args.on_missing_dictionary)
    return CityLookup(keys)


def _trigger(args, default):
    from routewise.streaming.runner import AVAILABLE_NOW

    return AVAILABLE_NOW if args.once else default


def run_strict(spark, args) -> None:
    from routewise.sinks.topics import TopicSink
    from routewise.streaming import strict_job as sj
    from routewise.streaming.runner import await_all, await_any_then_stop

    outputs = sj.StrictOutputs(
        args.run_dir,
        valid_topic=TopicSink("customers-usa", args.bootstrap_servers) if args.bootstrap_servers else None,
        dead_letter=TopicSink("customers-alerts", args.bootstrap_servers) if args.bootstrap_servers else None,
    )
    queries = sj.start_strict_job(spark, _source(args), _lookup(spark, args), outputs, trigger=_trigger(args, None))
    (await_all if args.once else await_any_then_stop)(queries)


def run_total(spark, args) -> None:
    from routewise.sinks.jdbc import JdbcTarget
    from routewise.sinks.rest import RestTarget
    from routewise.streaming.runner import await_all
    from routewise.streaming.total_job import FIXED_INTERVAL, JdbcRouteWriter, RestRouteWriter, start_total_job

    if args.jdbc_url:
        writer = JdbcRouteWriter(JdbcTarget(args.jdbc_url))
    else:
        writer = RestRouteWriter(RestTarget.from_conf(spark, on_error=args.on_error), outbox=f"{args.run_dir}/outbox")
    q = start_total_job(
        spark, _source(args), _lookup(spark, args), writer, f"{args.run_dir}/checkpoints/total", _trigger(args, FIXED_INTERVAL)
    )
    await_all([q])


def run_publish(spark, args) -> None:
    from routewise.plans.publish import publish_exports, publish_locations
    from routewise.sinks.topics import TopicSink

    sink = TopicSink(args.topic, bootstrap_servers=args.bootstrap_servers, path=args.topic_path)
    if args.candidates:
        candidates = spark.read.parquet(args.candidates)
    else:
        rows = [(args.dataset, i, uri) for i, uri in enumerate(args.uri, 1)]
        candidates = spark.createDataFrame(rows, "dataset string, priority int, uri string")
    if args.listing:
        _, report = publish_exports(candidates, spark.read.parquet(args.listing), sink)
    else:
        _, report = publish_locations(candidates, sink, args.run_dir)
    report.write.mode("overwrite").parquet(f"{args.run_dir}/publish_report")


def run_report(spark, args) -> None:
    from routewise.plans import batch

    plan = getattr(batch, args.name, None)
    if plan is None or args.name.startswith("_"):
        raise SystemExit(f"unknown report {args.name!r}")
    plan(spark, args.tables).write.mode("overwrite").parquet(args.out)


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="routewise", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="job", required=True)

    def topic_args(sp):
        sp.add_argument("--topic", default="customers-raw")
        sp.add_argument("--topic-path")
        sp.add_argument("--topic-glob", help="file name pattern of landed topic files in --topic-path")
        sp.add_argument("--bootstrap-servers")
        sp.add_argument("--max-offsets-per-trigger", type=int, default=MAX_OFFSETS_PER_TRIGGER)

    def stream_args(sp):
        topic_args(sp)
        sp.add_argument("--dictionary", required=True)
        sp.add_argument("--dictionary-format", choices=["text", "lines"], default="text")
        sp.add_argument("--on-missing-dictionary", choices=["fail", "empty"], default="fail")
        sp.add_argument("--run-dir", required=True)
        sp.add_argument("--once", action="store_true", help="drain the topic, then stop")

    stream_args(sub.add_parser("strict", help="strict four-sink streaming job"))
    total = sub.add_parser("total", help="total micro-batch job into REST or JDBC tables")
    stream_args(total)
    total.add_argument("--jdbc-url")
    total.add_argument("--on-error", choices=["fail", "continue"], default="fail")
    pub = sub.add_parser("publish", help="publish CSV exports to the topic")
    topic_args(pub)
    sources = pub.add_mutually_exclusive_group(required=True)
    sources.add_argument("--uri", action="append", help="location of one export; repeat it for fallbacks, best first")
    sources.add_argument("--candidates", help="Parquet table of (dataset, priority, uri)")
    pub.add_argument("--dataset", default="customers", help="name of the export that --uri gives")
    pub.add_argument("--listing", help="read the exports from this Parquet table (path, content), not their locations")
    pub.add_argument("--run-dir", required=True)
    rep = sub.add_parser("report", help="write one batch report")
    rep.add_argument("name")
    rep.add_argument("--tables", required=True)
    rep.add_argument("--out", required=True)

    args = p.parse_args(argv)
    spark = build_session(f"routewise-{args.job}")
    {"strict": run_strict, "total": run_total, "publish": run_publish, "report": run_report}[args.job](spark, args)


if __name__ == "__main__":
    main(sys.argv[1:])
