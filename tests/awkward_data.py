"""Generate a small input dataset dominated by edge cases and malformed records.

All data is synthetic, including the deliberately corrupted responses. Timestamps lie on a half-hour
grid with sub-second jitter so that rows fall on window boundaries, and values are drawn from short
lists so that ties are common.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import arrow_table, at, tick, asset_version
from tickloom import schemas
from tickloom.sources.inputs import INPUT_SCHEMAS

IDS = (
    ["lead"] * 8
    + ["peg"] * 3
    + ["Lead", "lead ", "été", "ÉTÉ", "old", "new", " ", "", None]
)
TEXTS = ["A", "A", "A", "A", "a", "B", "\U0001f600", "￮", "", None]
EXPLORER_URLS = {
    "old": "https://example.org/1",
    "new": "https://example.org/1",
    "peg": "",
}
EDGE_CASE_NUMBERS = [
    None,
    0.0,
    -0.0,
    -2.5,
    4e-9,
    5e-9,
    1.000000005,
    math.nan,
    math.inf,
    -math.inf,
    2e16,
]
NUMERIC_STRINGS = [
    *[
        "1",
        "2",
        "2.0",
        "-0",
        "0",
        " 3 ",
        "+4",
        "1e3",
        ".5",
        "7.",
        "NaN",
        "Infinity",
        "-Infinity",
    ],
    *["1d", "0x10", "1,2", "n/a", "1\n", "99999999999", "", "  ", None],
]
TIMESTAMP_JITTER = [timedelta(microseconds=n) for n in (0, 0, 0, 0, 1, -1, 500_000)]
LAGS = [
    timedelta(minutes=n) for n in (*[1] * 12, 0, -1, 60, 61, 1500, 4320, 4321, -9000)
]
MALFORMED_BODIES = [
    None,
    "",
    "<html></html>",
    "[1]",
    '{"data": [{"id": "cut',
    '{"timestamp": 1767225600} {"timestamp": 1767225600}',
    '{"timestamp": "1767225600"}',
    '{"timestamp": 1767225600.0}',
    '{"timestamp": -1}',
    '{"timestamp": 253402300800000}',
    '{"data": [{"timestamp": 1767225600}]}',
    '{"data": {"id": "lead"}, "timestamp": 1767225600}',
    '{"data":[5,"x",null,[],{},{"id":"lead","rank":7,"x":[1]}],"timestamp":1767225600}',
]


def write_input_tables(output_dir: Path, seed: int = 0, size: int = 700) -> str:
    """Write all input tables, with about ``size`` rows in ``ticks``. All are empty if it is 0."""
    rng = random.Random(seed)
    tables = {
        "ticks": _with_duplicates(
            rng, [_random_tick(rng, 60, 200) for _ in range(size)]
        ),
        "new_ticks": _with_duplicates(
            rng, [_random_tick(rng, 100, 230) for _ in range(size // 8)]
        ),
        "asset_history": [_random_version(rng, index) for index in range(size // 20)],
        "raw_envelopes": [
            {"snapshot_id": n * 3, **_random_document(rng)} for n in range(size // 15)
        ],
        "feed_responses": _with_duplicates(
            rng, [_random_response(rng, n) for n in range(size // 12)]
        ),
        "build_runs": [
            (n, _random_timestamp(rng, -100, 400)) for n in range(size // 15)
        ],
    }
    for name, rows in tables.items():
        pq.write_table(
            arrow_table(INPUT_SCHEMAS[name], rows), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _with_duplicates(rng: random.Random, rows: list) -> list:
    return rows + rng.choices(rows, k=len(rows) // 10)


def _random_timestamp(rng: random.Random, first_hour: int, last_hour: int) -> datetime:
    return at(rng.randint(2 * first_hour, 2 * last_hour) / 2) + rng.choice(
        TIMESTAMP_JITTER
    )


def _random_number(rng: random.Random, default: float) -> float | None:
    return rng.choice(EDGE_CASE_NUMBERS) if rng.random() < 0.12 else default


def _random_tick(rng: random.Random, first_hour: int, last_hour: int) -> dict:
    asset_id = rng.choice(IDS)
    event_time = _random_timestamp(rng, first_hour, last_hour)
    price = (
        100
        + 20 * math.sin((event_time - at()) / timedelta(hours=7))
        + rng.randint(-8, 8)
    )
    return tick(
        asset_id,
        event_time if rng.random() > 0.02 else None,
        1.1 if asset_id == "peg" else _random_number(rng, round(price, 1)),
        snapshot_id=rng.randint(0, 60) if rng.random() > 0.35 else 1,
        symbol=rng.choice(TEXTS),
        name=rng.choice(TEXTS),
        explorer=rng.choice([None, EXPLORER_URLS.get(asset_id)]),
        rank=rng.choice([None, 1, 2, 3]),
        volume_usd_24h=_random_number(
            rng, rng.choice([1.5, 2.5, 238630511618.01, 238630511618.02])
        ),
        market_cap_usd=_random_number(rng, rng.choice([1e6, 2e6, 3.5e11])),
        change_percent_24h=_random_number(rng, float(rng.randint(-6, 6))),
        processed_at=event_time + rng.choice(LAGS),
    )


def _random_version(rng: random.Random, index: int) -> dict:
    start = at(rng.randint(2, 8) * 24)
    end = rng.choice([None, start + timedelta(hours=rng.choice([-24, 0, 12, 24, 72]))])
    attributes = {name: rng.choice(TEXTS) for name in ("symbol", "name")}
    return asset_version(
        f"{rng.getrandbits(96):024X}{index:08X}",
        rng.choice(IDS),
        start,
        end,
        **attributes,
    )


def _random_document(rng: random.Random) -> dict:
    epoch_seconds = int(
        (_random_timestamp(rng, 60, 110) - datetime(1970, 1, 1)).total_seconds()
    )
    assets = [
        {
            **{name: rng.choice(NUMERIC_STRINGS) for name in schemas.FEED_FIELDS},
            "id": rng.choice(IDS),
        }
        for _ in range(rng.randint(0, 9))
    ]
    return {
        "data": rng.choice(
            [assets, assets, assets, [*assets, None, *assets[:2]], None]
        ),
        "timestamp": rng.choice(
            [epoch_seconds, epoch_seconds * 1000, epoch_seconds * 1000 + 250, None]
        ),
    }


def _random_response(rng: random.Random, snapshot_id: int) -> tuple:
    if snapshot_id < len(MALFORMED_BODIES):
        return (
            snapshot_id,
            _random_timestamp(rng, 60, 110),
            200,
            MALFORMED_BODIES[snapshot_id],
        )
    body = json.dumps(
        _random_document(rng),
        indent=rng.choice([None, 2]),
        ensure_ascii=rng.random() < 0.5,
    )
    return (
        snapshot_id,
        _random_timestamp(rng, 60, 110),
        rng.choice([200] * 8 + [304, 429]),
        body,
    )
