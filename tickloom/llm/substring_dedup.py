"""Substring deduplication across documents, using one FM-index per shard.

Querying every shard with every document would be quadratic, so the data is sharded by content:

1. A window's anchor is its minimizer: the minimum hash of its shorter word n-grams. Equal windows
   have equal anchors, so only windows whose anchor occurs in two documents can be duplicates.
2. These windows are routed to a bucket (``home``) determined by the first document containing
   their anchor (``owner``). Adjacent windows in the same bucket are merged into one passage.
3. An anchor with too much text for one bucket is a hot key. Its passages are deduplicated and
   routed again, with the whole window as the anchor. The owner then contains the window itself, so
   only its copy is indexed, and the others can be distributed over any number of tasks.
4. Each shard indexes its buckets and queries the index with the later documents' passages using
   backward search. Matching statistics of at least one window identify the repeated spans.
5. The spans found in a distinct passage are joined back to each of its copies in the first
   document containing it. Its copies in later documents are marked as duplicates in full.

The search compares words, not hashes, so an anchor hash collision cannot remove a word.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from tickloom.llm.corpus import identity, unpack_row, pack_row
from tickloom.llm.fm_index import FMIndex
from tickloom.llm.words import (
    TokenizedTexts,
    iter_chunk_slices,
    expand_segments,
    iter_text_chunks,
)
from tickloom.operators.skew import ConfigurableLimit, join_group_summary, join_lookup
from tickloom.session import add_package_to_worker_path
from tickloom.sources.scratch import materialize_to_table

# Target number of words indexed per task. Each task also queries about this many words.
SHARD_WORDS = ConfigurableLimit("spark.tickloom.llm.shardWords", 400_000)
# Shards shrink to give every partition work, but below this size an index is not worth building.
MIN_SHARD_WORDS = 10_000
# An anchor is treated as a hot key if its passages total more than this many words.
MAX_ANCHOR_WORDS = ConfigurableLimit("spark.tickloom.llm.maxAnchorWords", 4_000)
# Maximum windows per passage. Splitting long passages lets many short searches run in parallel.
PASSAGE_WINDOWS = 256

IDENTITY = "identity struct<doc_id: bigint, version: bigint>"


def remove_repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from each ``text``.

    Adds ``n_words`` (the original word count), ``n_removed`` and the ``removed`` spans, replacing
    columns of the same name and keeping all others. Whitespace in the remaining text is preserved.
    A null text stays null and has zero words. Duplicate rows get identical results. Texts are
    never truncated, and empty input returns an empty DataFrame.
    """

    def strip_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_spans(texts[rows], spans[rows])
                for rows in iter_chunk_slices(texts)
            ]
        )

    spans = find_repeated_spans(docs, window)
    packed = docs.select(pack_row(), "doc_id", "text")
    packed = packed.withColumn("row", col("row").dropFields("text"))
    with_spans = _with_identity(packed, "row").join(
        spans.hint("merge"), "identity", "left"
    )
    removed = coalesce("spans", array().cast(spans.schema["spans"].dataType))
    result = with_spans.select(
        "row",
        removed.alias("removed"),
        arrow_udf(strip_spans, "n_words bigint, text string")("text", removed).alias(
            "left"
        ),
        "text",
    ).selectExpr(
        "row",
        "coalesce(left.text, text) AS text",
        "left.n_words",
        "aggregate(removed, 0L, (words, span) -> words + span.end - span.start) AS n_removed",
        "removed",
    )
    return unpack_row(result, "text", "n_words", "n_removed", "removed")


def find_repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Return the ``identity`` and [start, end) word ``spans`` of each document with repeated text.

    A word is in a span if it is part of ``window`` consecutive words that also occur in a document
    with a smaller ``doc_id``. Repetition within a document or between rows with the same id does
    not count, and rows with a null id are ignored. Spans are sorted, disjoint and non-adjacent.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    spark = docs.sparkSession
    add_package_to_worker_path(spark)
    texts = _with_identity(docs.filter("doc_id IS NOT NULL")).withColumn(
        "start", lit(0)
    )
    routed = _route_passages(
        texts, window, max(1, 2 * window // 5), MAX_ANCHOR_WORDS.of(spark)
    )
    passages = routed.filter("owner IS NOT NULL").withColumn("indexed", lit(True))
    hot_passages = routed.filter("owner IS NULL")
    matches = _search_shards(passages, window).drop("origin")
    if not hot_passages.isEmpty():
        matches = matches.unionByName(_search_hot_anchors(hot_passages, window))
    spans = matches.groupBy("identity").agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    # Merge intervals: sort starts and ends separately, then split where start > previous end.
    merged = spans.selectExpr(
        "identity", "sort_array(spans.start) AS starts", "sort_array(spans.end) AS ends"
    ).selectExpr(
        "identity",
        "filter(starts, (start, i) -> i = 0 OR start > get(ends, i - 1)) AS start",
        "filter(ends, (end, i) -> i = size(ends) - 1 OR end < get(starts, i + 1)) AS end",
    )
    return materialize_to_table(
        merged.select("identity", arrays_zip("start", "end").alias("spans")), "spans"
    )


def _with_identity(docs: DataFrame, *extra_cols: str) -> DataFrame:
    typed = docs.selectExpr("bigint(doc_id) AS doc_id", "text", *extra_cols)
    return typed.select(identity(), "text", *extra_cols)


def _route_passages(
    texts: DataFrame, window: int, anchor_words: int, max_words: float
) -> DataFrame:
    """Return passages sharing an anchor with another document, with their ``owner`` and ``home``.

    Each row of ``texts`` is a document segment beginning at word offset ``start``, which its
    passages keep as ``origin``. Passages with a hot anchor have a null owner.
    """

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_anchor_runs(chunk, window, anchor_words)
            for chunk in iter_text_chunks(batches)
        )

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_extract_passages(chunk, window) for chunk in iter_text_chunks(batches))

    run_schema = f"{IDENTITY}, start int, anchor bigint, first int, windows int"
    runs = materialize_to_table(texts.mapInArrow(find_anchors, run_schema), "anchors")
    within_limit = col("words") <= max_words
    # Include the word offset so that a long document is spread over several buckets.
    bucket = xxhash64("owner", expr("furthest div 1024"))
    shared_anchors = (
        runs.groupBy("anchor")
        .agg(
            count("*").alias("runs"),
            F.min("identity.doc_id").alias("owner"),
            F.max("identity.doc_id").alias("last"),
            F.max(col("start") + col("first")).alias("furthest"),
            F.sum(col("windows") + (window - 1)).alias("words"),
        )
        .filter("owner < last")
        .select(
            "anchor",
            "runs",
            when(within_limit, col("owner")).alias("owner"),
            when(within_limit, bucket).otherwise(0).alias("home"),
        )
    )
    routes = (
        join_group_summary(
            runs,
            materialize_to_table(shared_anchors, "shared-anchors"),
            ["anchor"],
            "runs",
        )
        .groupBy("identity", "start")
        .agg(
            expr(
                "sort_array(collect_set(struct(first, windows, owner, home))) AS routes"
            )
        )
    )
    schema = f"{IDENTITY}, origin int, start int, text binary, words int, owner bigint, home bigint"
    joined = texts.join(routes.hint("merge"), ["identity", "start"])
    return materialize_to_table(joined.mapInArrow(extract_passages, schema), "passages")


def _search_hot_anchors(passages: DataFrame, window: int) -> DataFrame:
    """Find repeated spans in all ``passages``, searching byte-identical passages only once."""
    hashed = passages.withColumn("digest", unhex(sha2("text", 256)))
    distinct = materialize_to_table(
        hashed.groupBy("digest").agg(
            F.min(struct("identity", "start", "text")).alias("first"),
            count("*").alias("copies"),
        ),
        "distinct-passages",
    )
    rerouted = _route_passages(distinct.select("first.*"), window, window, math.inf)
    matches = (
        _search_shards(
            rerouted.withColumn("indexed", expr("identity.doc_id = owner")), window
        )
        .groupBy("identity", "origin")
        .agg(
            expr(
                "collect_set(struct(start - origin AS start, end - origin AS end)) AS spans"
            )
        )
    )
    digest_spans = (
        distinct.selectExpr(
            "digest", "copies", "first.identity", "first.start AS origin"
        )
        .join(matches.hint("merge"), ["identity", "origin"], "left")
        .selectExpr("digest", "copies", "identity.doc_id AS first_id", "spans")
    )
    copies = join_group_summary(
        hashed.drop("text"),
        materialize_to_table(digest_spans, "searched"),
        ["digest"],
        "copies",
    )
    spans_expr = (
        "if(identity.doc_id > first_id, array(struct(0 AS start, words AS end)), spans)"
    )
    return copies.withColumn("span", explode(expr(spans_expr))).selectExpr(
        "identity", "start + span.start AS start", "start + span.end AS end"
    )


def _search_shards(passages: DataFrame, window: int) -> DataFrame:
    """Assign buckets to shards and search each one.

    For skewed shards, the queries are salted and the index is replicated for each salt value.
    """

    def search_shard(shard: pa.Table) -> pa.Table:
        return _find_shard_repeats(shard, window)

    spark = passages.sparkSession
    total_words, indexed_words = passages.selectExpr(
        "sum(words)", "sum(if(indexed, words, 0))"
    ).first()
    words_per_partition = (total_words or 0) // int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    shard_size = min(SHARD_WORDS.of(spark), max(words_per_partition, MIN_SHARD_WORDS))
    num_shards = math.ceil((indexed_words or 1) / shard_size)
    sharded = passages.withColumn("shard", pmod("home", lit(num_shards)))
    queries = sharded.filter("NOT indexed").groupBy("shard")
    skewed_shards = queries.agg(
        ceil(F.sum("words") / shard_size).alias("copies")
    ).filter("copies > 1")
    salted = (
        join_lookup(sharded, skewed_shards, ["shard"], "left")
        .fillna({"copies": 1})
        .withColumn("own", expr("pmod(xxhash64(identity, start), copies)"))
        .withColumn(
            "copy", expr("explode(if(indexed, sequence(0L, copies - 1), array(own)))")
        )
        .withColumn("streamed", expr("copy = own AND identity.doc_id > owner"))
        .select(
            "shard",
            "copy",
            "identity",
            "origin",
            "start",
            "text",
            "indexed",
            "streamed",
        )
    )
    schema = f"{IDENTITY}, origin int, start int, end int"
    return salted.groupBy("shard", "copy").applyInArrow(search_shard, schema)


def _find_anchor_runs(
    chunk: pa.RecordBatch, window: int, anchor_words: int
) -> pa.RecordBatch:
    """Return the runs of consecutive windows that share an anchor."""
    words = TokenizedTexts(chunk["text"])
    positions = np.arange(max(len(words.starts) - anchor_words + 1, 0))
    min_hashes = words.span_hashes(positions, positions + anchor_words)
    width = 1
    while step := min(width, window - anchor_words + 1 - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    starts = words.window_starts(window)
    anchors = min_hashes[starts]
    text_indices = words.text_of[starts]
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (anchors[1:] != anchors[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    run_starts = np.flatnonzero(is_run_start)
    rows = text_indices[run_starts]
    return pa.record_batch(
        {
            "identity": chunk["identity"].take(rows),
            "start": chunk["start"].take(rows),
            "anchor": anchors[run_starts].view(np.int64),
            "first": (starts[run_starts] - words.bounds[rows]).astype(np.int32),
            "windows": np.diff(run_starts, append=len(starts)).astype(np.int32),
        }
    )


def _extract_passages(chunk: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Merge each text's adjacent routes that share a bucket and extract their passages."""
    routes = chunk["routes"].flatten()
    rows = pc.list_parent_indices(chunk["routes"]).to_numpy()
    first, windows, buckets = (
        routes.field(name).to_numpy() for name in ("first", "windows", "home")
    )
    is_run_start = np.ones(len(rows), bool)
    is_run_start[1:] = (
        (np.diff(rows) != 0)
        | (buckets[1:] != buckets[:-1])
        | (np.diff(first) != windows[:-1])
    )
    run_starts = np.flatnonzero(is_run_start)
    run_lengths = np.add.reduceat(windows, run_starts)
    run_indices, part_indices = expand_segments(-(-run_lengths // PASSAGE_WINDOWS))
    route_indices = run_starts[run_indices]
    window_offsets = part_indices * PASSAGE_WINDOWS
    starts = first[route_indices] + window_offsets
    sizes = (
        np.minimum(run_lengths[run_indices] - window_offsets, PASSAGE_WINDOWS)
        + window
        - 1
    )
    words = TokenizedTexts(chunk["text"])
    word_indices = words.bounds[rows[route_indices]] + starts
    data = words.data.tobytes()
    byte_ranges = zip(
        words.starts[word_indices].tolist(),
        words.ends[word_indices + sizes - 1].tolist(),
    )
    return pa.record_batch(
        {
            "identity": chunk["identity"].take(rows[route_indices]),
            "origin": chunk["start"].take(rows[route_indices]),
            "start": (chunk["start"].to_numpy()[rows[route_indices]] + starts).astype(
                np.int32
            ),
            "text": pa.array(
                [data[start:end] for start, end in byte_ranges], pa.binary()
            ),
            "words": sizes.astype(np.int32),
            "owner": routes.field("owner").take(route_indices),
            "home": buckets[route_indices],
        }
    )


def _find_shard_repeats(shard: pa.Table, window: int) -> pa.Table:
    """Build and query a shard's FM-index, returning matches of at least ``window`` words."""
    identities = shard["identity"].combine_chunks()
    doc_ranks = np.unique(identities.field("doc_id").to_numpy(), return_inverse=True)[1]
    words = TokenizedTexts(shard["text"].combine_chunks())
    is_indexed, is_query = (shard[name].to_numpy() for name in ("indexed", "streamed"))

    def select_passages(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return words.codes[mask[words.text_of]], words.counts[mask], doc_ranks[mask]

    index = FMIndex(*select_passages(is_indexed), alphabet=int(words.codes.max()) + 1)
    match_lengths = index.matching_statistics(*select_passages(is_query))
    # Skip matches that are fully contained in the previous match.
    is_maximal = (match_lengths >= window) & (np.diff(match_lengths, prepend=0) >= 0)
    word_indices = np.flatnonzero(is_query[words.text_of])[is_maximal]
    rows = words.text_of[word_indices]
    starts = shard["start"].to_numpy()[rows] + word_indices - words.bounds[rows]
    return pa.table(
        {
            "identity": identities.take(rows),
            "origin": shard["origin"].take(rows),
            "start": starts.astype(np.int32),
            "end": (starts + match_lengths[is_maximal]).astype(np.int32),
        }
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text's original word count and remaining text (null if it has no spans)."""
    words = TokenizedTexts(texts)
    remaining: list[str | None] = [None] * len(texts)
    for row in np.flatnonzero(pc.list_value_length(spans).to_numpy()):
        text_start, text_end = words.byte_bounds[row : row + 2]
        # Removing a word also removes its trailing whitespace.
        offsets = np.append(
            words.starts[words.bounds[row] : words.bounds[row + 1]], text_end
        )
        span_bounds = [
            offsets[span[field]]
            for span in spans[row].as_py()
            for field in ("start", "end")
        ]
        bounds = [text_start, *span_bounds, text_end]
        parts = (
            words.data[start:end].tobytes()
            for start, end in zip(bounds[::2], bounds[1::2])
        )
        remaining[row] = b"".join(parts).decode(errors="replace")
    return pa.StructArray.from_arrays(
        [words.counts, pa.array(remaining, "string")], ["n_words", "text"]
    )
