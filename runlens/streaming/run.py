"""Command line for the continuous streaming jobs.

    python -m runlens.streaming.run raw --bootstrap broker:9092 --topic agent-events \\
        --registry s3a://lake/schema_versions --table s3a://lake/agent_events \\
        --checkpoint s3a://lake/_checkpoints/raw --dead-letters s3a://lake/dead_letters

    python -m runlens.streaming.run rollup --bootstrap broker:9092 --topic agent-events \\
        --registry s3a://lake/schema_versions --store s3a://lake/rollup \\
        --checkpoint s3a://lake/_checkpoints/rollup --dashboard s3a://lake/dashboard

With ``--files`` instead of ``--bootstrap``/``--topic``, a folder of Parquet
files with the topic's columns is the source.
"""

from __future__ import annotations

import argparse

from runlens.session import build_session
from runlens.sources import wire
from runlens.sources.lake import EventTable
from runlens.streaming import jobs, topic


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="runlens.streaming.run")
    parser.add_argument("job", choices=["raw", "rollup"])
    parser.add_argument("--bootstrap")
    parser.add_argument("--topic")
    parser.add_argument("--files", help="folder of Parquet topic records, instead of Kafka")
    parser.add_argument("--max-per-trigger", type=int, default=None)
    parser.add_argument("--registry", required=True, help="Parquet schema registry table")
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--dead-letters")
    parser.add_argument("--table", help="raw table folder (raw job)")
    parser.add_argument("--with-error-code", action="store_true", help="store the version-2 field")
    parser.add_argument("--resume", action="store_true", help="go on where the table's last commit ended (raw job, new checkpoint)")
    parser.add_argument("--partitions", type=int, help="partitions of the topic; --resume then starts Kafka behind what was read")
    parser.add_argument("--store", help="rollup store folder (rollup job)")
    parser.add_argument("--dashboard", help="dashboard result folder (rollup job)")
    parser.add_argument("--trigger", default="30 seconds")
    parser.add_argument("--once", action="store_true", help="process what is available, then stop")
    args = parser.parse_args(argv)

    spark = build_session(f"runlens-{args.job}")
    table = EventTable(spark, args.table) if args.job == "raw" else None
    if args.files:
        stream = topic.file_stream(spark, args.files, args.max_per_trigger)
    else:
        cores = spark.sparkContext.defaultParallelism
        start = "earliest"
        if table and args.resume and args.partitions:
            offsets = table.start_offsets(jobs.checkpoint_key(args.checkpoint), resume=True)
            start = topic.kafka_offsets(offsets, args.topic, args.partitions)
        stream = topic.kafka_stream(spark, args.bootstrap, args.topic, args.max_per_trigger, cores, start)
    registry = wire.registry_of(spark.read.parquet(args.registry))
    trigger = {"availableNow": True} if args.once else {"processingTime": args.trigger}
    if args.job == "raw":
        query = jobs.ingest_raw_events(
            stream,
            table,
            args.checkpoint,
            registry,
            dead_letters=args.dead_letters,
            with_error_code=args.with_error_code,
            trigger=trigger,
            resume=args.resume,
        )
    else:
        results = jobs.DashboardTables(args.dashboard) if args.dashboard else None
        query = jobs.ingest_rollup(
            stream, args.store, args.checkpoint, registry, dead_letters=args.dead_letters,
            results=results, trigger=trigger,
        )
    query.awaitTermination()


if __name__ == "__main__":
    main()
