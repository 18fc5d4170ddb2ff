"""Rate arithmetic shared by the win-rate and matchup operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-sided 95% normal quantile used by the Wilson interval.
Z95 = 1.959963984540054


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def centered_rate(wins, losses) -> Column:
    """``wins / (wins + losses) * 100 - 50``: points above an even record.

    Null when there are no games (no division error under ANSI mode).
    """
    w, lo = _col(wins), _col(losses)
    return F.try_divide(w, w + lo) * 100.0 - 50.0


def top_rank(r1, r2) -> Column:
    """The larger non-null of two ranks; null only when both are null."""
    return F.greatest(_col(r1), _col(r2))


def smoothed_rate(wins, losses, prior_games: float) -> Column:
    """Centered rate with ``prior_games`` pseudo-games at an even record."""
    w, lo = _col(wins), _col(losses)
    return (w + prior_games / 2.0) / (w + lo + prior_games) * 100.0 - 50.0


def wilson_bounds(wins, n, z: float = Z95) -> tuple[Column, Column]:
    """Wilson score interval of ``wins / n``, as centered rates (low, high)."""
    w, nn = _col(wins).cast("double"), _col(n).cast("double")
    p = w / nn
    z2 = z * z
    centre = p + z2 / (2.0 * nn)
    half = z * F.sqrt(p * (1.0 - p) / nn + z2 / (4.0 * nn * nn))
    denom = 1.0 + z2 / nn
    return (centre - half) / denom * 100.0 - 50.0, (centre + half) / denom * 100.0 - 50.0
