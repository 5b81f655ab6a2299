"""Queries that write and read back give no rows, not errors, when there is nothing to write."""

from __future__ import annotations

from runlens.plans import rollup_queries, wire_queries
from runlens.sources import tables


def test_json_export_after_all_data(spark, sf0001):
    found = rollup_queries.api_json_export(spark, sf0001, as_of="2031-01-01 00:00:00", model="none", agent_id="none")
    assert found.columns == ["route", "json"] and found.count() == 0


def test_dead_letters_of_an_empty_topic(spark, sf0001, tmp_path):
    tables.wire_records(spark, sf0001).limit(0).write.parquet(f"{tmp_path}/wire_records.parquet")
    tables.schema_versions(spark, sf0001).write.parquet(f"{tmp_path}/schema_versions.parquet")
    assert wire_queries.split_dead_letters(spark, str(tmp_path)).count() == 0
