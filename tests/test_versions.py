"""Test keyed tables against a dict-based reference implementation that applies writes sequentially."""

from random import Random

import pytest

from rowlore import settings
from rowlore.operators.versions import OPS, KeyedTable, resolve_versions
from rowlore.sources.literals import create_literal_df
from rowlore.sources.output import OutputTable
from tests.support import get_executed_plan, collect_sorted_tuples

WRITES_SCHEMA = "position bigint, key int, op string, value bigint"


def generate_random_writes(seed: int, ops=OPS, num_keys: int = 150) -> list[tuple]:
    """Generate writes over enough keys to cover every short operation sequence, with a third on one hot key."""
    rng = Random(seed)
    writes = [
        (
            position,
            0 if position % 3 == 0 else rng.randrange(num_keys),
            rng.choice(ops),
            position,
        )
        for position in range(1, 7 * num_keys)
    ]
    writes += rng.sample(writes, num_keys)
    rng.shuffle(writes)
    return writes


def apply_writes_sequentially(writes: list[tuple]) -> list[tuple]:
    state = {}
    for _, key, op, value in sorted(set(writes)):
        if op == "delete":
            state.pop(key, None)
        elif op == "upsert" or key not in state:
            state[key] = value
    return sorted(state.items())


@pytest.fixture
def table(folder) -> KeyedTable:
    return KeyedTable(folder, ["key"])


def make_key_value_df(spark, *rows):
    return create_literal_df(spark, rows, "key int, value bigint")


@pytest.mark.parametrize(
    "ops", [OPS, OPS[:1], OPS[:2], OPS[1:], OPS[::2]], ids="+".join
)
def test_resolve_versions_matches_sequential_writes(spark, either_size, ops):
    writes = generate_random_writes(1, ops)
    versions_df = create_literal_df(spark, writes, WRITES_SCHEMA).selectExpr(
        "*", "0 AS tiebreak"
    )
    assert collect_sorted_tuples(
        resolve_versions(versions_df, ["key"], ops).filter("op <> 'delete'"),
        "key",
        "value",
    ) == apply_writes_sequentially(writes)


@pytest.mark.parametrize(
    "upkeep",
    [lambda table: None, KeyedTable.tidy, KeyedTable.compact],
    ids=["", "tidy", "compact"],
)
def test_apply_is_order_independent_and_idempotent_across_maintenance(
    spark, table, configure, upkeep
):
    configure({settings.OPEN_WRITES.key: 2})
    writes = generate_random_writes(2)
    for batch in [writes[0::3], writes[1::3], writes[2::3], writes[0::3]]:
        table.apply(create_literal_df(spark, batch, WRITES_SCHEMA))
        upkeep(table)
    assert collect_sorted_tuples(table.rows("value")) == apply_writes_sequentially(
        writes
    )


def test_writes_without_positions_apply_in_call_order(spark, table):
    table.insert(make_key_value_df(spark, (1, 10), (2, 20), (3, 30)))
    table.insert(make_key_value_df(spark, (1, 11)))
    table.merge(make_key_value_df(spark, (2, 22)))
    table.merge(make_key_value_df(spark, (2, 21)))
    table.delete(make_key_value_df(spark, (3, 0), (3, 0), (99, 0)))
    assert collect_sorted_tuples(table.rows("value")) == [(1, 10), (2, 21)]
    table.insert(make_key_value_df(spark, (3, 31)))
    assert collect_sorted_tuples(table.rows("value")) == [(1, 10), (2, 21), (3, 31)]


def test_compaction_keeps_one_version_per_key_including_tombstones(spark, table):
    initial_df = create_literal_df(
        spark, [(1, 1, "upsert", 1), (2, 2, "upsert", 2)], WRITES_SCHEMA
    )
    table.apply(initial_df, ops=OPS[1:])
    table.apply(
        create_literal_df(
            spark, [(3, 1, "delete", None), (4, 2, "upsert", 4)], WRITES_SCHEMA
        ),
        ops=OPS[1:],
    )
    table.compact()
    assert collect_sorted_tuples(table.table.read(), "key", "op", "position") == [
        (1, "delete", 3),
        (2, "upsert", 4),
    ]
    version = table.table.version
    table.compact()
    assert table.table.version == version
    table.apply(initial_df, ops=OPS[1:])
    assert collect_sorted_tuples(table.rows("value")) == [(2, 4)]


def test_failed_compaction_leaves_table_readable(spark, table, monkeypatch):
    table.merge(make_key_value_df(spark, (1, 1)))
    table.merge(make_key_value_df(spark, (1, 2)))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(OutputTable, "commit", lambda *_: 1 / 0)
        table.compact()
    assert collect_sorted_tuples(table.rows("value")) == [(1, 2)]


def test_tidy_limits_write_count_without_rewriting_initial_load(
    spark, table, configure
):
    configure({settings.OPEN_WRITES.key: 2})
    table.load(make_key_value_df(spark, (0, 0)))
    (initial_write,) = table.table.writes
    for value in range(4):
        table.merge(make_key_value_df(spark, (1, value)))
        table.tidy()
    assert len(table.table.writes) == 2 and initial_write in table.table.writes
    assert collect_sorted_tuples(table.rows("value")) == [(0, 0), (1, 3)]


def test_reading_large_table_after_small_merge_avoids_shuffle(spark, table, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    table.load(
        spark.range(50_000).selectExpr("int(id) AS key", "xxhash64(id) AS value")
    )
    changes = [(1, 7, False), (2, 0, True), (-1, 9, False)]
    table.merge(
        create_literal_df(spark, changes, "key int, value long, deleted boolean")
    )
    result_df = table.rows("value")
    assert "Exchange hashpartitioning" not in get_executed_plan(result_df)
    assert result_df.count() == 50_000 and collect_sorted_tuples(
        result_df.filter("key IN (-1, 1, 2)")
    ) == [(-1, 9), (1, 7)]


def test_changed_since_returns_current_rows_for_keys_written_after_version(
    spark, table, either_size
):
    table.apply(
        create_literal_df(
            spark, [(5, key, "upsert", 5) for key in (1, 2, 3, 4)], WRITES_SCHEMA
        )
    )
    version = table.table.version
    table.apply(
        create_literal_df(
            spark,
            [(6, 1, "upsert", 6), (6, 2, "delete", None), (4, 3, "upsert", 4)],
            WRITES_SCHEMA,
        )
    )
    assert collect_sorted_tuples(table.changed_since(version, "value")) == [
        (1, 6, False),
        (2, None, True),
        (3, 5, False),
    ]
    assert table.changed_since(0).count() == 4
