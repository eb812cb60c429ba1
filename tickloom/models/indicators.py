"""Rolling indicators, momentum and forward labels for a staged price series.

Windows use time-based range frames, inclusive at both ends. Sums use exact integer arithmetic in
units of the last price decimal, so results do not depend on which other rows were read:
incremental and full builds are bit-for-bit identical.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame

from tickloom.functions import exact
from tickloom.functions.numbers import UNITS_PER_USD, pct_change_sql, price_units_sql
from tickloom.functions.signals import DEFAULT_THRESHOLDS, Thresholds, classify_signal
from tickloom.functions.times import DAY, HOUR, MINUTE, SECOND, WEEK
from tickloom.operators.timeseries import (
    Feature,
    trailing_sql,
    cumulative_sql,
    value_after,
    value_before,
    with_features,
)
from tickloom.schemas import VOLUME

SHORT_HORIZON = 6 * HOUR
LONG_HORIZON = DAY
TOLERANCE = 30 * MINUTE
# Upper bound on an indicator's relative error from floating-point rounding.
ROUNDING_ERROR = 2e-15


def _span_suffix(span: timedelta) -> str:
    return f"{span // SECOND}s" if span % HOUR else f"{span // HOUR}h"


def _name_digit_columns(prefix: str, digits: Sequence[str]) -> dict[str, str]:
    return {f"{prefix}_{index}": sql for index, sql in enumerate(digits)}


def _trailing_sums(
    prefix: str, digits: Sequence[str], span: timedelta
) -> dict[str, str]:
    return _name_digit_columns(
        prefix, [trailing_sql(f"sum({digit})", span) for digit in digits]
    )


def _moments(span: timedelta) -> Feature:
    """Define the intermediate columns for ``rolling_stats``, in price units and suffixed by span.

    For n prices with sum S and sum of squares Q, and the current row's price x, the columns are
    ``price_count`` n, ``mean`` S / n, ``spread`` n Q - S^2 and ``lead`` n x - S. The last two risk
    catastrophic cancellation, so the sums are first centred on an integer c near the mean using
    exact arithmetic: S becomes the excess E = S - n c, and Q becomes Q - c (S + E).
    """
    suffix = _span_suffix(span)
    n = f"price_count_{suffix}"
    mean = f"mean_{suffix}"
    spread = f"spread_{suffix}"
    lead = f"lead_{suffix}"
    centre = f"centre_{suffix}"
    excess = f"excess_{suffix}"
    # Products of 20-bit digits can be summed over a week of per-second prices without overflow.
    bits, num_digits = (20, 3) if span <= WEEK else (15, 4)
    packed_bits = 2 * bits

    x = _name_digit_columns(
        f"price_{bits}", exact.split("price_units", bits, num_digits)
    )
    squares = exact.pack_digits(exact.multiply([*x], [*x]), bits)
    s = _trailing_sums(
        f"total_{suffix}", exact.split("price_units", packed_bits, 2), span
    )
    q = _trailing_sums(f"squares_{suffix}", squares, span)
    e = _name_digit_columns(
        excess,
        [f"{a} - {n} * {b}" for a, b in zip(s, exact.split(centre, packed_bits, 2))],
    )
    s_plus_e = exact.unpack_digits(
        [f"({a} + {b})" for a, b in zip(s, e)], bits, num_digits
    )
    shift = _name_digit_columns(
        f"shift_{suffix}",
        exact.multiply(exact.split(centre, bits, num_digits), s_plus_e),
    )
    centred_q = _name_digit_columns(
        f"moved_{suffix}",
        [f"{a} - {b}" for a, b in zip(q, exact.pack_digits([*shift], bits))],
    )
    return Feature(
        lookback=span,
        inputs={"price_units": f"nvl({price_units_sql('price_usd')}, 0L)", **x},
        first_pass={n: trailing_sql("count(price_usd)", span), **s, **q},
        between_passes={
            mean: f"{exact.to_double([*s], packed_bits)} / greatest({n}, 1L)",
            centre: f"bigint({mean})",
            **e,
            **shift,
            **centred_q,
            excess: exact.to_double([*e], packed_bits),
            spread: f"{n} * {exact.to_double([*centred_q], packed_bits)} - {excess} * {excess}",
            lead: f"{n} * double(price_units - {centre}) - {excess}",
            **_z_score(suffix, exact.to_decimal([*centred_q], packed_bits)),
        },
        # This no-op window blocks predicate pushdown. A pushed-down filter on the z-score would
        # inline and re-evaluate all of the expressions above many times.
        second_pass={f"z_{suffix}": cumulative_sql(f"last(own_z_{suffix})")},
    )


def _z_score(suffix: str, centred_squares: str) -> dict[str, str]:
    """Build expressions for ``own_z``, a double that compares correctly to one-decimal thresholds.

    Within rounding error of a threshold, compare lead^2 (n - 1) with threshold^2 n spread using
    exact integers. If those exceed 37 digits, treat the z-score as equal to the threshold.
    """
    n = f"price_count_{suffix}"
    spread = f"spread_{suffix}"
    lead = f"lead_{suffix}"
    abs_z = f"distance_{suffix}"
    tenths = f"tenths_{suffix}"
    excess = f"bigint(excess_{suffix})"
    exact_lead = (
        f"CAST({n} * (price_units - centre_{suffix}) - {excess} AS decimal(19,0))"
    )
    exact_spread = f"({n} * {centred_squares} - {excess} * {excess})"
    factor = f"({tenths} * {tenths} * {n})"
    return {
        abs_z: f"""
            CASE WHEN {spread} = 0 THEN 0D WHEN price_usd IS NOT NULL
                 THEN sqrt({lead} * {lead} * ({n} - 1) / ({n} * {spread})) END""",
        tenths: f"rint(10 * {abs_z})",
        f"own_z_{suffix}": f"""
            if({lead} < 0 AND {abs_z} > 0, -1D, 1D) *
            if(abs({abs_z} - {tenths} / 10) < {ROUNDING_ERROR}D * {abs_z},
               {tenths} / 10 * if({factor} * {spread} < 1e37
                                  AND {exact_lead} * {exact_lead} * (100 * ({n} - 1))
                                      < {exact_spread} * bigint({factor}), {1 - 2**-52}D, 1D),
               {abs_z})""",
    }


def rolling_stats(span: timedelta = DAY) -> Feature:
    """Define the price count, mean, sample standard deviation and z-score over a trailing ``span``.

    For 24 hours, the outputs are ``price_count_24h``, ``ma_24h_usd``, ``stddev_24h_usd`` and
    ``z_score_24h``. Null prices are ignored. The z-score is 0 unless the deviation is positive.
    """
    suffix = _span_suffix(span)
    n = f"price_count_{suffix}"
    mean = f"mean_{suffix}"
    spread = f"spread_{suffix}"
    lead = f"lead_{suffix}"
    outputs = {
        n: n,
        f"ma_{suffix}_usd": f"""
            CASE WHEN {lead} = 0 AND price_usd IS NOT NULL THEN double(price_usd)
                 WHEN {n} > 0 THEN {mean} / {UNITS_PER_USD}D END""",
        f"stddev_{suffix}_usd": f"""
            CASE WHEN {n} > 1 THEN sqrt({spread} / ({n} * ({n} - 1))) / {UNITS_PER_USD}D
                 WHEN {n} = 1 THEN 0D END""",
        f"z_score_{suffix}": f"z_{suffix}",
    }
    return replace(_moments(span), outputs=outputs)


def momentum(
    offset: timedelta = SHORT_HORIZON, tolerance: timedelta = TOLERANCE
) -> Feature:
    """Define lagged price and volume, and their changes, from the latest row about ``offset`` ago.

    For six hours, the outputs are ``last_price_usd_6h``, ``last_volume_usd_6h``,
    ``pct_change_since_last`` and ``volume_pct_change``. A change is 0 unless its base is positive.
    """
    lag_price = f"last_price_usd_{_span_suffix(offset)}"
    lag_volume = f"last_volume_usd_{_span_suffix(offset)}"
    lag_feature = value_before(
        {lag_price: "price_usd", lag_volume: "volume_usd_24h"}, offset, tolerance
    )
    volume_decimal, lag_volume_decimal = (
        f"CAST({name} AS {VOLUME})" for name in ("volume_usd_24h", lag_volume)
    )
    outputs = {
        lag_price: lag_price,
        lag_volume: lag_volume_decimal,
        "pct_change_since_last": pct_change_sql("price_usd", lag_price, otherwise="0D"),
        # Use slower decimal arithmetic only when the volumes are too close for double precision.
        "volume_pct_change": f"""
            if(abs(volume_usd_24h - {lag_volume}) < 1e-5 * {lag_volume}, {pct_change_sql(volume_decimal, lag_volume_decimal)},
               {pct_change_sql("volume_usd_24h", lag_volume, otherwise="0D")})""",
    }
    return replace(lag_feature, outputs=outputs)


def relative_strength(
    span: timedelta = DAY,
    offset: timedelta = SHORT_HORIZON,
    tolerance: timedelta = TOLERANCE,
) -> Feature:
    """Define ``gain``, ``loss`` and RSI relative to the price about ``offset`` earlier.

    The RSI (``rsi_24h`` for 24 hours) is gains as a percentage of gains plus losses over the span,
    without smoothing. It is 50 unless both gains and losses occur, even if the price only rises.
    """
    suffix, bits = _span_suffix(span), 31
    lag_feature = value_before({"rsi_base": "price_usd"}, offset, tolerance)
    gains = _trailing_sums(f"gains_{suffix}", exact.split("rise", bits, 2), span)
    losses = _trailing_sums(f"losses_{suffix}", exact.split("fall", bits, 2), span)
    gain_sum = exact.to_double([*gains], bits)
    loss_sum = exact.to_double([*losses], bits)
    return Feature(
        lookback=span + lag_feature.lookback,
        first_pass=lag_feature.first_pass,
        between_passes={
            "move": price_units_sql("(price_usd - rsi_base)"),
            "rise": "greatest(move, 0L)",
            "fall": "greatest(-move, 0L)",
        },
        second_pass={**gains, **losses},
        outputs={
            "gain": "greatest(price_usd - rsi_base, 0)",
            "loss": "greatest(rsi_base - price_usd, 0)",
            f"rsi_{suffix}": f"if({gain_sum} > 0 AND {loss_sum} > 0, 100 * {gain_sum} / ({gain_sum} + {loss_sum}), 50D)",
        },
    )


def forward_label(horizon: timedelta, tolerance: timedelta = TOLERANCE) -> Feature:
    """Define labels for the earliest price about ``horizon`` later and whether it is higher (0/1).

    For six hours, the outputs are ``target_price_next_6h`` and ``target_direction_next_6h``. These
    training labels use future data and must never feed a signal, as that causes look-ahead bias.
    """
    target = f"target_price_next_{_span_suffix(horizon)}"
    lead_feature = value_after(target, "price_usd", horizon, tolerance)
    direction = (
        f"CASE WHEN {target} > price_usd THEN 1 WHEN {target} IS NOT NULL THEN 0 END"
    )
    return replace(
        lead_feature,
        outputs={
            **lead_feature.outputs,
            f"target_direction_next_{_span_suffix(horizon)}": direction,
        },
    )


SIGNAL_FEATURES = (rolling_stats(), relative_strength())
LABEL_FEATURES = (forward_label(SHORT_HORIZON), forward_label(LONG_HORIZON))
FACT_FEATURES = (*SIGNAL_FEATURES, momentum(), *LABEL_FEATURES)

# A fact row depends on the ticks from 30.5 hours before it to 24.5 hours after it.
LOOKBACK = max(feature.lookback for feature in FACT_FEATURES)
LOOKAHEAD = max(feature.lookahead for feature in FACT_FEATURES)


def with_signals(
    prices: DataFrame,
    extra_features: Sequence[Feature] = (),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Add the 24-hour indicators, ``extra_features`` and a ``signal`` column to each price."""
    features_df = with_features(prices, [*SIGNAL_FEATURES, *extra_features])
    return features_df.withColumn("signal", classify_signal(limits=thresholds))
