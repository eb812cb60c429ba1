"""Tokenize documents and split them into pieces that each fit in a training sequence."""

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from tickloom.llm.words import (
    to_binary_array,
    sizes_to_offsets,
    iter_chunk_slices,
    expand_segments,
    flatten_to_bytes,
)
from tickloom.session import add_package_to_worker_path

TOKEN_ID_DTYPE = np.dtype("<u4")

# Each worker caches token ids by fragment and clears the cache once it exceeds roughly this size.
MAX_CACHE_BYTES = 96 << 20
CACHE_ENTRY_BYTES = 130
# Larger than the default, since each distinct fragment in a chunk costs a lookup in Python.
CHUNK_BYTES = 2 << 20

# An optional space followed by UTF-8 Latin letters, which the byte-level regex never splits.
PLAIN_WORD_PATTERN = re.compile(
    rb" ?(?:[A-Za-z]++|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])++"
)
# A byte-level vocabulary maps non-printable bytes to code points starting at 256.
NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_TO_CODE_POINT = [
    256 + NON_PRINTABLE_BYTES.index(byte) if byte in NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


def tokenize_to_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Return one row per piece: ``doc_id``, 0-based ``piece``, ``start``, ``length`` and ``ids``.

    Each document is tokenized in full and followed by ``end_id``; a null or empty text yields only
    that id. Documents longer than ``capacity`` are split, with the remainder in the first piece and
    all later pieces full. ``ids`` holds little-endian uint32 values. Duplicate rows each produce
    their own pieces, ``doc_id`` is passed through, and other columns are ignored. The tokenizer
    file is read only on the driver. Empty input returns an empty DataFrame.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_worker_encoder(definition.value)
        for batch in batches:
            for rows in iter_chunk_slices(batch["text"], CHUNK_BYTES):
                ids, offsets = encoder.encode(batch["text"][rows])
                ids_with_eos = np.insert(ids, offsets[1:], end_id)
                yield _split_into_pieces(
                    batch["doc_id"][rows], ids_with_eos, np.diff(offsets) + 1, capacity
                )

    add_package_to_worker_path(spark)
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return texts.mapInArrow(tokenize, schema)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-sizes // capacity)
    doc_indices, piece_indices = expand_segments(piece_counts)
    ends = (
        sizes[doc_indices] - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    packed = to_binary_array(
        ids.view(np.uint8), sizes_to_offsets(ends - starts) * TOKEN_ID_DTYPE.itemsize
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": packed.cast(pa.binary()),
        }
    )


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per word without changing the encoded output.

    A byte-level tokenizer pre-tokenizes with a regex before applying merges, so the text can safely
    be split wherever that regex is guaranteed to split. Other tokenizers receive whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._may_cut = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        data, offsets = flatten_to_bytes(texts)
        splits = np.flatnonzero(self._cuts(data, offsets))
        fragments = to_binary_array(data, splits).dictionary_encode()
        distinct = fragments.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids, id_offsets = flatten_to_bytes(
            self._ids_of(distinct).take(fragments.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            id_offsets[np.searchsorted(splits, offsets)] // TOKEN_ID_DTYPE.itemsize,
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        split_mask = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            # Only classify ASCII: any other character could be whitespace or a letter.
            is_visible = (data > 0x20) & (data < 0x7F)
            is_line_feed = data == ord("\n")
            is_space = is_line_feed | (data == ord(" "))
            is_lower = (data >= ord("a")) & (data <= ord("z"))
            is_punctuation = (data == ord(".")) | (data == ord(","))
            split_mask[1:-1] = (
                is_visible[:-1] & is_space[1:] | is_lower[:-1] & is_punctuation[1:]
            )
            split_mask[1:-1] |= is_line_feed[:-1] & is_visible[1:]
            split_mask[:-2] |= is_space[:-1] & is_visible[1:]
            # Added tokens are matched before the regex runs, so do not split texts containing them.
            for token in self._added:
                contains_token = pc.match_substring(
                    to_binary_array(data, offsets), token
                )
                for row in pc.indices_nonzero(contains_token).to_pylist():
                    split_mask[offsets[row] : offsets[row + 1]] = False
        split_mask[offsets] = True
        return split_mask

    def _ids_of(self, fragments: list[bytes]) -> pa.Array:
        if self._known_bytes > MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        cache_lookups = zip(fragments, map(self._known.get, fragments))
        packed = [ids or self._learn(fragment) for fragment, ids in cache_lookups]
        return pa.array(packed, pa.large_binary())

    def _learn(self, fragment: bytes) -> bytes:
        if self._may_cut and PLAIN_WORD_PATTERN.fullmatch(fragment):
            byte_level_text = fragment.decode("latin-1").translate(BYTE_TO_CODE_POINT)
            ids = [token.id for token in self._model.tokenize(byte_level_text)]
        else:
            text = fragment.decode(errors="replace")
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        packed = self._known[fragment] = struct.pack(f"<{len(ids)}I", *ids)
        self._known_bytes += CACHE_ENTRY_BYTES + len(fragment) + len(packed)
        return packed


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> CachingEncoder:
    # Spark already runs a worker on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(definition)
