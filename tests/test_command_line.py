"""The command lines run a named query and a streaming job end to end."""

from __future__ import annotations

import os
import shutil

from runlens.plans import run as query_cli
from runlens.sources import tables
from runlens.streaming import run as stream_cli


def test_query_command_writes_its_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "latency")
    query_cli.main(["latency_by_model", sf0001, "--param", "as_of=2025-03-07 18:00:00", "--out", out])
    assert spark.read.parquet(out).columns == ["model", "avg_latency_ms", "requests"]


def test_stream_command_catches_up_once(spark, sf0001, tmp_path):
    source = tmp_path / "source"
    source.mkdir()
    shutil.copy(tables.table_path(sf0001, "wire_records"), source / "part-0.parquet")
    common = ["--files", str(source), "--registry", tables.table_path(sf0001, "schema_versions"), "--once"]
    stream_cli.main(
        ["raw", *common, "--checkpoint", str(tmp_path / "ck-raw"), "--table", str(tmp_path / "table"),
         "--dead-letters", str(tmp_path / "dead"), "--with-error-code"]
    )
    assert os.path.isdir(tmp_path / "table" / "commits")
    stream_cli.main(
        ["rollup", *common, "--checkpoint", str(tmp_path / "ck-rollup"), "--store", str(tmp_path / "store"),
         "--dashboard", str(tmp_path / "dash"), "--dead-letters", str(tmp_path / "dead2")]
    )
    assert spark.read.parquet(str(tmp_path / "dash" / "summary")).count() == 1
