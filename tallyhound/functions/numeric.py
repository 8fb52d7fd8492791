"""Special mathematical functions not built into Spark. Arguments are column names or SQL expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Stirling's series is accurate to about 1e-13 at or above this threshold; smaller inputs use a lookup table.
_STIRLING_THRESHOLD = 24


def logistic(x: str) -> Column:
    """Compute ``1 / (1 + exp(-x))``. The result stays in [0, 1] even for extreme ``x``."""
    return expr(f"1D / (1D + exp(-({x})))")


def softplus(x: str) -> Column:
    """Compute ``ln(1 + exp(x))`` without overflow. Equivalent to ``-ln(1 - p)`` for ``p = logistic(x)``."""
    return expr(f"greatest({x}, 0D) + log1p(exp(-abs({x})))")


def log_factorial(n: str) -> Column:
    """Compute ``ln(n!)`` for a non-negative integer ``n``."""
    lookup_values = ", ".join(
        f"{math.lgamma(k + 1)!r}D" for k in range(_STIRLING_THRESHOLD)
    )
    x = f"double({n})"
    series = f"(1D / 12 - (1D / 360 - 1D / (1260 * {x} * {x})) / ({x} * {x})) / {x}"
    stirling = f"({x} + 0.5D) * ln({x}) - {x} + 0.5D * ln(2 * pi()) + {series}"
    return expr(
        f"if({x} < {_STIRLING_THRESHOLD}, get(array({lookup_values}), try_cast({x} AS int)), {stirling})"
    )


def floor_as_double(x: str) -> Column:
    """Return the floor of ``x`` as a double, preserving values outside the 64-bit integer range."""
    return expr(f"if(rint({x}) > {x}, rint({x}) - 1, rint({x}))")
