"""Line arithmetic and exact rounding as JVM-side Column expressions.

Amounts are decimals end to end. Spark caps the scale of a decimal quotient
(to 6 places once precision runs out), so ``round(a * 100 / b, 2)`` can round
twice and land one cent off. The helpers below round a quotient with integer
division instead, which is exact: for ``q = a / b * m`` rounded half away from
zero to ``p`` places,

    round(q, p) = sign(a) * sign(b) * ((|a| * 2k + |b|) div (2 |b|)) / 10^p,

with ``k = m * 10^p``. Everything stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.sources.schemas import AMOUNT, MEASURE

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_revenue(quantity: ColumnOrName = "quantity", unit_price: ColumnOrName = "unit_price",
                 discount: ColumnOrName = "discount") -> Column:
    """quantity x unit_price x (1 - discount); null when the discount is null (SQL semantics)."""
    return _col(quantity) * _col(unit_price) * (F.lit(1) - _col(discount))


def measure_revenue(quantity: ColumnOrName = "quantity", unit_price: ColumnOrName = "unit_price",
                    discount: ColumnOrName = "discount") -> Column:
    """Line revenue as the dashboard measures read it: a null discount counts as no discount."""
    return line_revenue(quantity, unit_price, F.coalesce(_col(discount), F.lit(0)))


def line_cost(quantity: ColumnOrName = "quantity", unit_cost: ColumnOrName = "unit_cost") -> Column:
    """quantity x the product's current unit cost."""
    return _col(quantity) * _col(unit_cost)


def rounded_quotient(a: ColumnOrName, b: ColumnOrName, multiplier: int = 1, places: int = 2,
                     dtype: T.DecimalType = AMOUNT) -> Column:
    """round(a / b * multiplier, places), half away from zero, computed exactly.

    Null when ``b`` is zero or either side is null.
    """
    a, b = _col(a), _col(b)
    k = multiplier * 10 ** places
    units = F.call_function(
        "div",
        F.abs(a) * F.lit(2 * k) + F.abs(b),
        F.abs(b) * F.lit(2),
    )
    signed = units * F.signum(a).cast("int") * F.signum(b).cast("int")
    value = signed.cast(T.DecimalType(38, 0)) / F.lit(10 ** places)
    return F.when(b != 0, value.cast(dtype))


def pct(a: ColumnOrName, b: ColumnOrName, places: int = 2) -> Column:
    """a / b x 100 rounded half away from zero; null when b is 0 or null."""
    return rounded_quotient(a, b, 100, places, T.DecimalType(38, places))


def ratio(a: ColumnOrName, b: ColumnOrName, places: int = 2) -> Column:
    """a / b rounded half away from zero; null when b is 0 or null."""
    return rounded_quotient(a, b, 1, places, T.DecimalType(38, places))


def round_amount(c: ColumnOrName, places: int = 2) -> Column:
    """Round a decimal half away from zero (Spark's ``round`` on decimals) to an AMOUNT."""
    return F.round(_col(c), places).cast(T.DecimalType(38, places))


def as_measure(c: ColumnOrName) -> Column:
    """Cast an unrounded total to the measure type, decimal(38,4)."""
    return _col(c).cast(MEASURE)


def div0(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Dashboard division: a / b as a double, 0 when b is 0 or null."""
    return F.coalesce(F.try_divide(_col(a).cast("double"), _col(b).cast("double")), F.lit(0.0))


def pct0(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Dashboard percentage: a / b x 100 as a double, 0 when b is 0 or null."""
    return div0(a, b) * F.lit(100.0)
