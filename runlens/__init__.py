"""runlens: Spark jobs for analysing execution events of software agents.

Events arrive as framed Avro records on a topic. Two consumers land them: a
streaming writer appends them to a raw lake table with commit history, and a
rollup indexer keeps a per-minute pre-aggregate. Queries answer traffic,
failure, latency and token-use questions from the rollup, and table jobs
read, travel through and maintain the raw table's history.

Subpackages:
    functions  column expressions shared by every job (time buckets, rounding,
               bucketing) and the small per-record Avro codec helper
    sources    readers and writers: the given tables, the topic wire format,
               the raw lake table with history, the hourly rollup store
    operators  DataFrame-to-DataFrame transforms: rollup, analytics,
               dashboard figures, history, layout and pipeline metrics
    streaming  Structured Streaming jobs that ingest the topic
    plans      named end-to-end queries over a folder of tables
"""

__version__ = "0.1.0"
