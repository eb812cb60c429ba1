"""Schemas of the feed and of every stored table, as column name -> Spark SQL type."""

from collections.abc import Mapping

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to the DDL string that Spark's readers and ``struct<...>`` types accept."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


PRICE_SCALE = 8
VOLUME_DIGITS = 24
PRICE = f"decimal(18,{PRICE_SCALE})"
VOLUME = f"decimal({VOLUME_DIGITS},{PRICE_SCALE})"

# Maps each asset field in the feed to its silver column name and type.
FEED_FIELDS = {
    "id": ("asset_id", "string"),
    "symbol": ("symbol", "string"),
    "name": ("name", "string"),
    "rank": ("rank", "int"),
    "supply": ("supply", "double"),
    "maxSupply": ("max_supply", "double"),
    "priceUsd": ("price_usd", "double"),
    "marketCapUsd": ("market_cap_usd", "double"),
    "volumeUsd24Hr": ("volume_usd_24h", "double"),
    "changePercent24Hr": ("change_percent_24h", "double"),
    "vwap24Hr": ("vwap_24h", "double"),
    "explorer": ("explorer", "string"),
}

FEED_ASSET = dict.fromkeys(FEED_FIELDS, "string")
DOCUMENT = {"data": f"array<struct<{to_ddl(FEED_ASSET)}>>", "timestamp": "bigint"}
ENVELOPES = {"snapshot_id": "bigint", **DOCUMENT}

RESPONSES = {
    "snapshot_id": "bigint",
    "fetched_at": "timestamp",
    "http_status": "int",
    "body": "string",
}

BUILD_RUNS = {"run_id": "bigint", "run_time": "timestamp"}

DAY_PARTITIONS = {"year": "string", "month": "string", "day": "string"}

TICKS = {
    "snapshot_id": "bigint",
    **dict(FEED_FIELDS.values()),
    "event_time": "timestamp",
    "processed_at": "timestamp",
}
RANKED_TICKS = {**TICKS, "performance_rank": "bigint"}
SILVER = {**RANKED_TICKS, "load_id": "string", **DAY_PARTITIONS}

PRICES = {
    "price_sk": "string",
    "asset_id": "string",
    "price_usd": PRICE,
    "volume_usd_24h": VOLUME,
    "event_time": "timestamp",
}

# SCD Type 2 attributes: a change to any of them creates a new version of the asset.
TRACKED_COLUMNS = {"symbol": "string", "name": "string", "explorer": "string"}

OBSERVATIONS = {
    "asset_id": "string",
    **TRACKED_COLUMNS,
    "event_time": "timestamp",
    "processed_at": "timestamp",
}

ASSET_HISTORY = {
    "asset_sk": "string",
    "asset_id": "string",
    **TRACKED_COLUMNS,
    "updated_at": "timestamp",
    "valid_from": "timestamp",
    "valid_to": "timestamp",
}

CALENDAR = {
    "date_key": "string",
    "full_date": "date",
    "year": "int",
    "month": "int",
    "month_name": "string",
    "quarter": "string",
    "week_of_year": "string",
    "is_weekend": "int",
}

LATEST_PRICES = {
    "asset_sk": "string",
    "asset_id": "string",
    "date_key": "string",
    "price_usd": PRICE,
    "event_time": "timestamp",
    "processed_at": "timestamp",
}

INTRADAY = {
    "fact_sk": "string",
    "asset_sk": "string",
    "date_key": "string",
    "event_time": "timestamp",
    "price_usd": PRICE,
    "ma_24h_usd": "double",
    "z_score_24h": "double",
    "rsi_24h": "double",
    "pct_change_since_last": "double",
    "volume_pct_change": "double",
    "target_price_next_24h": PRICE,
    "target_price_next_6h": PRICE,
    "target_direction_next_6h": "int",
    "hour_of_day": "int",
    "day_of_week": "string",
}

# Feature fact columns that depend on neither the absolute price level nor future prices.
FACT_INDICATORS = (
    "z_score_24h",
    "rsi_24h",
    "pct_change_since_last",
    "volume_pct_change",
)

# Row-level surrogate keys, and measures that change with nearly every tick.
HIGH_CARDINALITY_COLUMNS = {
    *("price_sk", "fact_sk"),
    *("price_usd", "market_cap_usd", "volume_usd_24h", "vwap_24h"),
    *("ma_24h_usd", "target_price_next_24h", "target_price_next_6h", *FACT_INDICATORS),
}

SIGNALS = {
    "asset_id": "string",
    "asset_sk": "string",
    "symbol": "string",
    "name": "string",
    "event_time": "timestamp",
    "price_usd": "double",
    "ma_24h_usd": "double",
    "z_score_24h": "double",
    "rsi_24h": "double",
    "signal": "string",
}

# Key columns that identify a tick in its asset's time series.
EVENT_KEYS = {"asset_id": "string", "event_time": "timestamp"}

CHECK_RESULTS = {
    "table_name": "string",
    "column_name": "string",
    "check_name": "string",
    "rows_checked": "bigint",
    "failures": "bigint",
    "status": "string",
}
