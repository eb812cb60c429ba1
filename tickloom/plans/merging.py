"""Key-based upserts into stored tables."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, collect_set, count, expr

from tickloom.operators.merge import diff_schemas, upsert, with_flags
from tickloom.operators.skew import Lookup, build_lookup
from tickloom.sources.tables import Partition, Table

logger = logging.getLogger(__name__)


def merge_into(table: Table, updates: DataFrame, key: str) -> None:
    """Upsert ``updates`` into ``table`` by ``key``, without deleting any rows.

    Only partitions with updates are rewritten, so a key must determine its partition. If the
    stored schema differs from the declared one, the whole table is migrated in the same write:
    added columns are null in existing rows, removed ones are dropped, and retyped ones are cast.
    """
    _merge(table, *prepare_updates(table, updates, key), key)


def merge_and_report(table: Table, updates: DataFrame, key: str) -> DataFrame:
    """Upsert, and return the table with each row's ``action``: 'replaced', 'inserted' or 'kept'.

    Partitions without updates are never joined, regardless of the size of the updates.
    """
    prepared, partitions = prepare_updates(table, updates, key)
    stored = table.read(partitions).selectExpr(key, "'replaced' AS action")
    matched = prepared.rows.select(key).join(stored, key, "left")
    actions = build_lookup(matched.fillna("inserted", "action"))
    _merge(table, prepared, partitions, key)
    affected = _with_actions(table, partitions, actions, key)
    unaffected = table.read(set(table.partitions()) - set(partitions))
    return affected.unionByName(unaffected, allowMissingColumns=True).fillna(
        "kept", "action"
    )


def prepare_updates(
    table: Table, updates: DataFrame, key: str
) -> tuple[Lookup, list[Partition]]:
    """Materialize updates in the table's schema, collecting size and partitions in one pass."""
    partitions = collect_set(array(*table.partition_by).cast("array<string>"))
    prepared = build_lookup(
        table.conform(updates), [key], partitions=partitions, count=count("*")
    )
    return prepared, table.checked(prepared.figures["partitions"])


def _merge(
    table: Table, updates: Lookup, partitions: list[Partition], key: str
) -> None:
    stored_schema = table.stored_layout()
    if schema_diff := diff_schemas(stored_schema, table.layout):
        logger.info("Rewriting %s to follow %s", table.path, schema_diff)
        stored = table.conform(replace(table, layout=stored_schema).read())
        table.overwrite(upsert(stored, updates, key))
    elif partitions:
        updates_df = updates.rows
        row_count = updates.figures["count"]
        if is_large := table.is_large(partitions, row_count):
            updates_df = table.arrange(updates_df, row_count, len(partitions))
        merged = upsert(table.read(partitions, located=True), updates_df, key, updates)
        table.replace_partitions(merged, arranged=is_large)


def _with_actions(
    table: Table, partitions: list[Partition], actions: Lookup, key: str
) -> DataFrame:
    if actions.is_small:
        return table.read(partitions).join(actions.hinted(), key, "left")
    flags = actions.rows.selectExpr(
        key, "true AS _updated", "action = 'replaced' AS _replaced"
    )
    return with_flags(table.read(partitions, located=True), flags, key).select(
        key,
        *(name for name in table.layout if name != key),
        expr(
            "CASE WHEN _replaced THEN 'replaced' WHEN _updated THEN 'inserted' END AS action"
        ),
    )
