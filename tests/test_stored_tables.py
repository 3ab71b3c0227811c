"""Tests for read consistency of stored tables during and after writes, merges and failures."""

import pytest
from pyspark.sql.functions import raise_error

from claimsieve.functions.rows import create_literal_df
from claimsieve.sources.keyed import KeyedTable
from tests.support import collect_by_key


def test_reader_keeps_snapshot_when_table_is_replaced(spark, warehouse):
    table = warehouse["t"]
    table.replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(snapshot_df.union(snapshot_df))
    assert (snapshot_df.count(), table.read().count()) == (3, 6)


def test_multi_table_replace_publishes_nothing_if_one_write_fails(spark, warehouse):
    failing_df = spark.range(1).filter(raise_error("disk full").isNull())
    with pytest.raises(Exception, match="disk full"):
        warehouse.replace_together({"sound": spark.range(3), "broken": failing_df})
    assert warehouse["sound"].current() is None
    assert len(warehouse["sound"].superseded_paths()) == 1


def test_keyed_table_compaction_preserves_rows(spark, warehouse):
    table, expected = KeyedTable(warehouse["t"], ["key"], ["version"], max_parts=3), {}
    for step in range(6):
        changes = [(step, step), (step - 1, step if step % 2 else -1)]
        table.upsert(create_literal_df(spark, changes, "key int, version int"))
        expected |= {
            key: max(version, expected.get(key, -1)) for key, version in changes
        }
        assert collect_by_key(table.read(), "version", "key") == expected
        assert len(warehouse["t"].paths()) <= 3


def test_small_upserts_do_not_rewrite_base_data(spark, warehouse):
    table = KeyedTable(warehouse["t"], ["key"], ["version"], max_parts=2)
    table.upsert(spark.range(100).selectExpr("id AS key", "1 AS version"))
    (base_path,) = warehouse["t"].paths()
    for change in [(5, 2), (6, 0), (100, 0)]:
        table.upsert(create_literal_df(spark, [change], "key long, version int"))
    assert base_path in warehouse["t"].paths()
    assert collect_by_key(table.read(), "version", "key") == dict.fromkeys(
        range(100), 1
    ) | {5: 2, 100: 0}


def test_published_returns_latest_version(spark, warehouse):
    table = warehouse["t"]
    staged = table.stage(spark.range(1))
    for version in range(20):
        table.publish(staged, str(version))
        assert table.published().tag == str(version)
