"""Idempotent loads into the silver layer.

Each load deletes rows from any previous attempt and then appends. A day partition is rewritten
only if it contains such rows, so a first attempt costs no more than writing its own rows.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_set, count_if, lit

from tickloom.functions.times import day_partition_columns, epoch_to_time
from tickloom.ingest.envelopes import normalize_envelopes, explode_ticks
from tickloom.ingest.responses import filter_landed, land_responses
from tickloom.operators.skew import join_lookup, build_lookup
from tickloom.schemas import DAY_PARTITIONS, EVENT_KEYS
from tickloom.sources.lakehouse import Lakehouse, count_rows_and_days
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import Partition, Table


def load_ticks(
    silver: Table,
    ticks_df: DataFrame,
    load_id: str,
    partitions: Collection[Partition] = (),
) -> None:
    """Load flattened ticks by event date, replacing any previous attempt with this ``load_id``.

    Pass the ticks' day ``partitions``, if known, to skip the scan that discovers them.
    """
    new_df = ticks_df.withColumns({"load_id": lit(load_id), **day_partition_columns()})
    if silver.exists():
        is_same_load = col("load_id").eqNullSafe(load_id)
        previous_df = silver.read(partitions or silver.partitions_of(new_df)).filter(
            is_same_load
        )
        if affected_partitions := silver.partitions_of(previous_df):
            retained_df = silver.read(affected_partitions).filter(~is_same_load)
            silver.replace_partitions(
                retained_df,
                affected_partitions,
                arranged=silver.is_large(affected_partitions),
            )
    silver.append(silver.arrange(new_df, *count_rows_and_days(ticks_df)), arranged=True)


def remove_snapshots(
    silver: Table,
    snapshots_df: DataFrame,
    partitions: Collection[Partition] | None = None,
) -> None:
    """Delete the given snapshots' rows from ``partitions``, or from the whole table if None."""
    if not silver.exists():
        return
    id_lookup = build_lookup(snapshots_df.select("snapshot_id"))
    matched_df = join_lookup(
        silver.read(partitions), id_lookup, ["snapshot_id"], "left_semi"
    )
    if affected_partitions := silver.partitions_of(matched_df):
        retained_df = join_lookup(
            silver.read(affected_partitions), id_lookup, ["snapshot_id"], "left_anti"
        )
        silver.replace_partitions(
            retained_df,
            affected_partitions,
            arranged=silver.is_large(affected_partitions),
        )


def backfill(
    silver: Table, envelopes_df: DataFrame, run_time: datetime | None = None
) -> None:
    """Load archived envelopes, replacing each snapshot's existing rows across all partitions."""
    remove_snapshots(silver, envelopes_df)
    silver.append(
        normalize_envelopes(envelopes_df, run_time).withColumns(day_partition_columns())
    )


def backfill_lake(
    lake: Lakehouse, envelopes_df: DataFrame, run_time: datetime | None = None
) -> None:
    """Backfill silver and record the keys of inserted and deleted ticks for the next build.

    The keys are written first so that a crash cannot leave a deleted tick unrecorded.
    """
    if lake.intraday.exists():
        ids_df = envelopes_df.select("snapshot_id")
        replaced_df = join_lookup(
            lake.silver.read(), ids_df, ["snapshot_id"], "left_semi"
        )
        changed_keys_df = replaced_df.select(*EVENT_KEYS).union(
            explode_ticks(envelopes_df).select(*EVENT_KEYS)
        )
        lake.pending_repairs.append(changed_keys_df)
    backfill(lake.silver, envelopes_df, run_time)


def load_landed(
    silver: Table, envelopes_df: DataFrame, run_time: datetime | None = None
) -> None:
    """Load envelopes from the raw zone into the matching silver day partitions.

    Envelopes are read by day and ranked within each row, so the write needs no shuffle.
    """
    if silver.exists():
        partition_cols = day_partition_columns(epoch_to_time("timestamp"))
        snapshots_df = materialize(
            envelopes_df.withColumns(partition_cols).select(
                "snapshot_id", *partition_cols
            )
        )
        remove_snapshots(silver, snapshots_df, silver.partitions_of(snapshots_df))
    silver.append(
        normalize_envelopes(envelopes_df, run_time).withColumns(
            day_partition_columns()
        ),
        arranged=True,
    )


def ingest_responses(
    responses_df: DataFrame, lake: Lakehouse, run_time: datetime | None = None
) -> DataFrame:
    """Land responses in the raw zone, load them into silver, and return each snapshot's status."""
    status_df = land_responses(responses_df, lake.raw)
    landed_lookup = build_lookup(
        filter_landed(status_df),
        ["snapshot_id"],
        days=collect_set(array(*DAY_PARTITIONS)),
        misfits=count_if(~col("is_plain")),
    )
    partitions = Table.checked(landed_lookup.figures["days"])
    raw_df = lake.raw.read(partitions, all_plain=not landed_lookup.figures["misfits"])
    ids_df = landed_lookup.hinted().select("snapshot_id")
    load_landed(lake.silver, raw_df.join(ids_df, "snapshot_id", "left_semi"), run_time)
    return status_df
