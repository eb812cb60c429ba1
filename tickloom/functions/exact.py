"""Exact multi-precision integer sums using 64-bit arithmetic.

Computing a window sum as the difference of two prefix sums requires exact arithmetic: with
doubles, one price spike would reduce the precision of every later window, and a constant price
would not have a standard deviation of exactly zero. Sums of squared prices also overflow Spark's
widest decimal. Each integer is therefore split into base ``2 ** bits`` digits that are summed
independently, with headroom against overflow, and only the final total is converted to a double.

The helpers take and return Spark SQL expressions, least significant digit first. Digits may
be negative or exceed their base, so addition and subtraction need no carry propagation.
"""

from collections.abc import Sequence


def split(value: str, bits: int, count: int) -> list[str]:
    """Split ``value`` into ``count`` digits in base ``2 ** bits``. The last digit is signed."""
    if count == 1:
        return [value]
    return [_low_bits(value, bits), *split(_high_bits(value, bits), bits, count - 1)]


def multiply(left: Sequence[str], right: Sequence[str]) -> list[str]:
    """Return the digits of the product, using long multiplication without carry propagation."""
    digit_terms: list[list[str]] = [[] for _ in range(len(left) + len(right) - 1)]
    for i, left_digit in enumerate(left):
        for j, right_digit in enumerate(right):
            digit_terms[i + j].append(f"{left_digit} * {right_digit}")
    return [_sum(terms) for terms in digit_terms]


def pack_digits(digits: Sequence[str], bits: int) -> list[str]:
    """Repack ``digits`` at twice the bit width, leaving fewer digits to sum."""
    digit_terms: list[list[str]] = [[] for _ in range(len(digits) // 2 + 1)]
    for i, digit in enumerate(digits):
        if i % 2:
            digit_terms[i // 2].append(f"shiftleft({_low_bits(digit, bits)}, {bits})")
            digit_terms[i // 2 + 1].append(_high_bits(digit, bits))
        else:
            digit_terms[i // 2].append(digit)
    return [_sum(terms) for terms in digit_terms]


def unpack_digits(digits: Sequence[str], bits: int, count: int) -> list[str]:
    """Invert ``pack_digits``, returning ``count`` digits that are narrow enough to multiply."""
    halves = (
        split(digit, bits, min(2, count - 2 * i)) for i, digit in enumerate(digits)
    )
    return [half for pair in halves for half in pair]


def to_double(digits: Sequence[str], bits: int) -> str:
    """Convert ``digits`` to a double, propagating carries first to avoid cancellation error."""
    if len(digits) == 1:
        return f"double({digits[0]})"
    low_digit, next_digit, *higher_digits = digits
    upper = to_double(
        [_sum([next_digit, _high_bits(low_digit, bits)]), *higher_digits], bits
    )
    return f"({upper} * {1 << bits}D + double({_low_bits(low_digit, bits)}))"


def to_decimal(digits: Sequence[str], bits: int) -> str:
    """Convert ``digits`` to an exact decimal. The value must have fewer than 38 decimal digits."""
    # Within that bound, everything above the lowest 64 bits fits in a single long.
    split_at = -(-64 // bits)
    upper = _sum(
        [f"shiftleft({digit}, {bits * i})" for i, digit in enumerate(digits[split_at:])]
    )
    value = f"CAST({upper} AS decimal(38,0))"
    for digit in reversed(digits[:split_at]):
        value = f"({value} * {1 << bits}L + {digit})"
    return value


def _low_bits(digit: str, bits: int) -> str:
    return f"({digit} & {(1 << bits) - 1}L)"


def _high_bits(digit: str, bits: int) -> str:
    return f"shiftright({digit}, {bits})"


def _sum(terms: Sequence[str]) -> str:
    return f"({' + '.join(terms)})"
