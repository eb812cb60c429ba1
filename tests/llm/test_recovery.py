"""Tests that jobs return the same rows when repeated worker failures cause shuffle output loss."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, apply_random_edits, random_text
from tickloom.llm.exact_dedup import exact_duplicates
from tickloom.llm.mixing import build_mix_report
from tickloom.llm.near_dedup import drop_near_duplicates
from tickloom.llm.packing import pack_with_ids
from tickloom.llm.queries import (
    SEQUENCE_TOKENS,
    SHARD_TREE,
    build_training_pieces,
    build_training_mix_config,
)
from tickloom.llm.sharding import assign_shards
from tickloom.llm.substring_dedup import remove_repeated_spans
from tickloom.sources.scratch import materialize_to_table

JOBS = {
    "exact_duplicates": exact_duplicates,
    "near_duplicates": drop_near_duplicates,
    "repeats": lambda df: remove_repeated_spans(df).drop("removed"),
    "mixing": lambda df: build_mix_report(df, build_training_mix_config(df)),
    "packing": lambda df: pack_with_ids(
        build_training_pieces(df), SEQUENCE_TOKENS
    ).drop("ids"),
    "sharding": lambda df: assign_shards(df, SHARD_TREE),
}


@contextmanager
def failing_machine(spark) -> Iterator[list[int]]:
    """Simulate losing the local worker on every second new shuffle, once it has map output.

    The scheduler then unregisters all shuffle output and recomputes what it needs. Yields a list
    that collects the shuffle IDs at which a failure was injected.
    """
    context = spark.sparkContext._jsc.sc()
    tracker = context.env().mapOutputTracker()
    host = context.env().blockManager().blockManagerId().host()
    lost_shuffle_ids, stop_event = [], Event()

    def get_latest_shuffle_id() -> int:
        return max(
            map(int, tracker.shuffleStatuses().keys().mkString(" ").split()), default=-1
        )

    def inject_failures(next_failure_id: int) -> None:
        while not stop_event.wait(0.005):
            shuffle_id = get_latest_shuffle_id()
            if shuffle_id >= next_failure_id and tracker.getNumAvailableOutputs(
                shuffle_id
            ):
                context.dagScheduler().workerRemoved(
                    "worker", host, "made up for the test"
                )
                lost_shuffle_ids.append(shuffle_id)
                next_failure_id = shuffle_id + 2

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures, get_latest_shuffle_id() + 1)
        try:
            yield lost_shuffle_ids
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize("name", JOBS)
def test_shuffle_output_loss_does_not_change_results(spark, rng, name):
    originals = [random_text(rng, rng.randrange(100, 400)) for _ in range(30)]
    texts = [
        *originals,
        *originals[:1] * 20,
        *(apply_random_edits(rng, text, 1) for text in originals[:10]),
    ]
    docs_df = materialize_to_table(
        documents(spark, [(n, text, f"s{n % 3}") for n, text in enumerate(texts)]),
        "docs",
    )
    baseline_df = materialize_to_table(JOBS[name](docs_df), name)
    with failing_machine(spark) as lost_shuffle_ids:
        recovered_df = materialize_to_table(JOBS[name](docs_df), name)
    assert lost_shuffle_ids
    assert_same_rows(recovered_df, baseline_df, tolerance=0)
