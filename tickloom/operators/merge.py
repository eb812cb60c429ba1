"""Upsert rows by key and detect schema changes."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit

from tickloom.operators.skew import Lookup, join_lookup, build_lookup
from tickloom.schemas import Schema

# Physical row location columns, mapped to the Parquet metadata expressions that produce them.
LOCATION = {
    "_file": "xxhash64(_metadata.file_path)",
    "_position": "_metadata.row_index",
}
# Number of 64-bit words per bitmap. Each bitmap covers a block of a file, with one bit per row.
_BITMAP_WORDS = 32
_BITMAP_BLOCK = f"_position div {64 * _BITMAP_WORDS}"
_WORD = f"int(_position div 64 % {_BITMAP_WORDS})"
_BIT = "int(_position % 64)"


@dataclass(frozen=True)
class SchemaDiff:
    """Column differences between two schemas. Falsy if there are none."""

    added: tuple[str, ...]
    removed: tuple[str, ...]
    retyped: tuple[str, ...]

    def __bool__(self) -> bool:
        return bool(self.added or self.removed or self.retyped)


def diff_schemas(old: Schema, new: Schema) -> SchemaDiff:
    """Compare two schemas by column name and type."""
    return SchemaDiff(
        added=tuple(name for name in new if name not in old),
        removed=tuple(name for name in old if name not in new),
        retyped=tuple(name for name in new if name in old and old[name] != new[name]),
    )


def upsert(
    target: DataFrame,
    updates: DataFrame | Lookup,
    key: str,
    stale_keys: Lookup | None = None,
) -> DataFrame:
    """Return ``updates`` plus the ``target`` rows whose unique ``key`` is not in ``updates``.

    Pass ``stale_keys`` if the keys are known without computing the updates. It may contain
    duplicates and additional keys to delete. If ``target`` has the ``LOCATION`` columns, its full
    rows are not shuffled even when there are too many keys to broadcast.
    """
    if stale_keys is None:
        updates = stale_keys = (
            updates if isinstance(updates, Lookup) else build_lookup(updates, [key])
        )
    if stale_keys.is_small or not has_location_columns(target):
        unchanged_df = target.join(stale_keys.hinted().select(key), key, "left_anti")
    else:
        flags = stale_keys.rows.select(key, lit(True).alias("_outdated"))
        unchanged_df = (
            with_flags(target, flags, key).filter("NOT _outdated").drop("_outdated")
        )
    updates_df = updates.rows if isinstance(updates, Lookup) else updates
    return unchanged_df.drop(*LOCATION).unionByName(
        updates_df, allowMissingColumns=True
    )


def has_location_columns(df: DataFrame) -> bool:
    """Return whether ``df`` has all the ``LOCATION`` columns."""
    return LOCATION.keys() <= set(df.columns)


def with_flags(df: DataFrame, flags: DataFrame, key: str) -> DataFrame:
    """Add each boolean column of ``flags``, true if any row with the same ``key`` has it set.

    ``df`` must have the ``LOCATION`` columns. Only keys and row locations are shuffled. Matches
    are joined back as bitmaps with one bit per row, which can be broadcast even when the keys
    themselves are far too large.
    """
    flag_cols = [name for name in flags.columns if name != key]
    block_keys = ["_file", "_stretch"]
    # The explode stops Spark from recomputing a derived key at each reference in _pack_key.
    keyed_flags = flags.withColumn(key, explode(array(key)))
    flags_by_key = keyed_flags.groupBy(_pack_key(keyed_flags, key)).agg(
        *(F.max(name).alias(name) for name in flag_cols)
    )
    matches = df.select(_pack_key(df, key), *LOCATION).join(flags_by_key, key).drop(key)
    bitmaps = (
        matches.withColumn("_stretch", expr(_BITMAP_BLOCK))
        .repartition(*block_keys)
        .groupBy(*block_keys, expr(f"{_WORD} AS _word"))
        .agg(
            *(
                expr(f"bit_or(shiftleft(bigint({name}), {_BIT})) AS {name}")
                for name in flag_cols
            )
        )
        .groupBy(*block_keys)
        .agg(*map(_build_bitmap, flag_cols))
    )
    joined_df = join_lookup(
        df.withColumn("_stretch", expr(_BITMAP_BLOCK)), bitmaps, block_keys, "left"
    )
    flag_exprs = (
        expr(f"bit_get({name}[{_WORD}], {_BIT}) <=> 1 AS {name}") for name in flag_cols
    )
    return joined_df.select(*df.columns, *flag_exprs)


def _pack_key(df: DataFrame, key: str) -> Column:
    """Encode the join key losslessly, packing hex digests into half as many bytes."""
    if dict(df.dtypes)[key] != "string":
        return col(key)
    digest_sql = f"unhex(`{key}`)"
    packed_sql = f"if(hex({digest_sql}) = `{key}`, {digest_sql} || X'00', binary(`{key}`) || X'01')"
    return expr(packed_sql).alias(key)


def _build_bitmap(name: str) -> Column:
    words = (f"bit_or(if(_word = {word}, {name}, 0L))" for word in range(_BITMAP_WORDS))
    return expr(f"array({', '.join(words)}) AS {name}")
