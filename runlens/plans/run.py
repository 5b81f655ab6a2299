"""Run one named query over a folder of tables from the command line.

    python -m runlens.plans.run latency_by_model /data/tables
    python -m runlens.plans.run model_breakdown /data/tables --param model=atlas-xl \\
        --param as_of="2025-03-07 18:00:00" --out /data/results/atlas --format json

Queries are looked up by name in the plan modules; ``--param`` passes a
keyword argument (whole numbers are passed as integers).
"""

from __future__ import annotations

import argparse

from runlens.plans import alert_queries, lake_queries, rollup_queries, stream_queries, upkeep_queries, wire_queries
from runlens.session import build_session

MODULES = (rollup_queries, lake_queries, upkeep_queries, alert_queries, wire_queries, stream_queries)


def find_query(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"unknown query {name}")


def _value(text: str):
    return int(text) if text.lstrip("-").isdigit() else text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="runlens.plans.run")
    parser.add_argument("query")
    parser.add_argument("folder", help="folder holding <table>.parquet")
    parser.add_argument("--param", action="append", default=[], help="name=value keyword argument")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", choices=["parquet", "json", "csv"], default="parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)

    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(f"runlens-{args.query}")
    result = find_query(args.query)(spark, args.folder, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
