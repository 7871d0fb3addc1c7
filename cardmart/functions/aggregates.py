"""Aggregate expressions shared across reports."""

from __future__ import annotations

IS_FRAUD = "es_fraude = 1"
FRAUD_COUNT = f"count_if({IS_FRAUD})"


def total(amount: str, scale: int = 2) -> str:
    """Sum as a maximum-precision decimal to avoid overflow; 0 if there are no values."""
    return f"coalesce(sum(cast({amount} AS decimal(38,{scale}))), 0)"


def fraud_amount(scale: int = 2) -> str:
    """Sum the amounts of fraudulent rows; 0 if there are none."""
    return total(f"if({IS_FRAUD}, monto_transaccion, NULL)", scale)


def records(condition: str = "true") -> str:
    """Sum the transaction counts of the report rows that match ``condition``."""
    return f"coalesce(sum(if({condition}, records, 0)), 0)"


def ratio(numerator: str, denominator: str) -> str:
    """Compute an unrounded ratio; null if ``denominator`` is 0."""
    return f"try_divide(cast({numerator} AS double), cast({denominator} AS double))"


def percent(numerator: str, denominator: str) -> str:
    """Compute an unrounded percentage; null if ``denominator`` is 0."""
    return ratio(f"100 * cast({numerator} AS double)", denominator)


def trend_slope(sum_xy: str, sum_y: str, num_points: str) -> str:
    """Compute the least-squares slope of a series indexed from 0 to ``num_points`` - 1.

    ``sum_y`` is the sum of the values and ``sum_xy`` is the sum of index times value, so zero-valued
    points need no row. With decimal sums the numerator is exact, and a constant series has a slope
    of exactly 0. The result is null for a single point.
    """
    return ratio(
        f"6 * (2 * {sum_xy} - ({num_points} - 1) * {sum_y})",
        f"{num_points} * (power({num_points}, 2) - 1)",
    )


def trend_intercept(slope: str, sum_y: str, num_points: str) -> str:
    """Compute the least-squares intercept (the value at index 0) for a slope from ``trend_slope``."""
    return f"({ratio(sum_y, num_points)} - {slope} * ({num_points} - 1) / 2)"
