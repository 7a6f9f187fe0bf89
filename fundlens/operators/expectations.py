"""Which valuation multiples a company's growth and returns justify within its sector.

Investors pay more for growth and for returns on equity. Within each sector
the logarithm of a multiple is fitted as a plane over both, so a company can
be compared with what peers like it cost instead of with the sector's middle.

The fit needs only means, variances and covariances per sector. Spark merges
those from partial results without loss of precision, so a sector of any size
is fitted from one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions.numeric import div, finite_or_null
from fundlens.operators.joins import join_groups
from fundlens.schemas import CHEAP

# Two drivers are taken to lie on one line if rounding alone could part them.
_ON_ONE_LINE = 1e-12


def _fit(multiple: str, x: str, y: str) -> dict[str, Column]:
    """Aggregates for ln(multiple) = a + b * x + c * y by least squares, over rows that have all three."""
    used = (F.col(multiple) > 0) & F.col(x).isNotNull() & F.col(y).isNotNull()
    target, first, second = F.when(used, F.log(multiple)), F.when(used, F.col(x)), F.when(used, F.col(y))
    return {
        f"{multiple}_n": F.count(target),
        f"{multiple}_means": F.array(F.avg(target), F.avg(first), F.avg(second)),
        f"{multiple}_spread": F.array(F.var_pop(first), F.var_pop(second), F.covar_pop(first, second), F.covar_pop(first, target), F.covar_pop(second, target)),
    }


def _coefficients(multiple: str) -> Column:
    """a, b and c from the aggregates; NULL where the fit is not unique."""
    mean, spread = F.col(f"{multiple}_means"), F.col(f"{multiple}_spread")
    xx, yy, xy, xt, yt = (spread[k] for k in range(5))
    rest = xx * yy - xy * xy
    unique = (F.col(f"{multiple}_n") >= 3) & (rest > F.lit(_ON_ONE_LINE) * xx * yy)
    b, c = F.try_divide(yy * xt - xy * yt, rest), F.try_divide(xx * yt - xy * xt, rest)
    return F.when(unique, F.struct((mean[0] - b * mean[1] - c * mean[2]).alias("a"), b.alias("b"), c.alias("c")))


def expectation_fits(universe: DataFrame, multiples: Sequence[str] = CHEAP, x: str = "revenue_growth", y: str = "roe") -> DataFrame:
    """One row per sector with a struct ``<multiple>_fit`` (``a``, ``b``, ``c``) for each multiple."""
    aggregates = [column.alias(name) for m in multiples for name, column in _fit(m, x, y).items()]
    return universe.groupBy("sector").agg(*aggregates).select("sector", *[_coefficients(m).alias(f"{m}_fit") for m in multiples])


def expected_multiples(universe: DataFrame, multiples: Sequence[str] = CHEAP, x: str = "revenue_growth", y: str = "roe") -> DataFrame:
    """Per company ``<multiple>_expected`` and ``<multiple>_to_expected``, which is above 1 for a share dearer than its peers justify.

    Rows with a multiple of zero or below, as from a loss, have no part in the
    fit and no ratio, but are told what to expect. An expectation is NULL
    without growth or return, if it is not finite, and where the sector's fit
    is not unique: with fewer than three rows, or with growth and return on
    one line. Runs a Spark job when called.
    """
    rows = join_groups(universe.select("ticker", "sector", x, y, *multiples), expectation_fits(universe, multiples, x, y), ["sector"])
    columns = []
    for m in multiples:
        fit = F.col(f"{m}_fit")
        expected = finite_or_null(F.exp(fit["a"] + fit["b"] * F.col(x) + fit["c"] * F.col(y)))
        columns += [expected.alias(f"{m}_expected"), F.when(F.col(m) > 0, div(F.col(m), expected)).alias(f"{m}_to_expected")]
    return rows.select("ticker", "sector", *columns)
