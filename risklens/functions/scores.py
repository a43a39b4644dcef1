"""Scoring column expressions: bands, severities, weighted means, rates, labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from risklens.functions.text import _col, nullif_blank

# Risk bands in display order with their inclusive upper bounds; above 75 is CRITICAL.
RISK_BANDS = ["LOW", "MEDIUM", "HIGH", "CRITICAL"]
RISK_BAND_UPPER = {"LOW": 25.0, "MEDIUM": 50.0, "HIGH": 75.0}
HIGH_BANDS = ["HIGH", "CRITICAL"]


def risk_band(c: Column | str) -> Column:
    """LOW (<=25), MEDIUM (<=50), HIGH (<=75), CRITICAL (above); null for null."""
    x = _col(c)
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(x <= 25, "LOW").when(x <= 50, "MEDIUM").when(x <= 75, "HIGH")
            .otherwise("CRITICAL"))


def clip(c: Column, low: float = 0.0, high: float = 100.0) -> Column:
    """Clip to [low, high], keeping null."""
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(low)), F.lit(high)))


def floor_zero(c: Column) -> Column:
    """max(x, 0) that keeps null (``greatest`` alone would turn null into 0)."""
    return F.when(c.isNotNull(), F.greatest(c, F.lit(0.0)))


def exp_severity(c: Column | str, scale: float) -> Column:
    """``100 * (1 - exp(-max(x, 0) / scale))``; null counts as 0; in [0, 100]."""
    x = F.coalesce(_col(c).cast("double"), F.lit(0.0))
    return clip(F.lit(100.0) * (F.lit(1.0) - F.exp(-F.greatest(x, F.lit(0.0)) / F.lit(float(scale)))))


def weighted_mean_available(components: Mapping[str, float] | Sequence[tuple[Column | str, float]]) -> Column:
    """Sum of w*x over non-null components divided by the sum of their weights.

    No available component gives 0; the result is clipped to [0, 100].
    """
    items = list(components.items()) if isinstance(components, Mapping) else list(components)
    num = sum((F.coalesce(_col(c) * F.lit(float(w)), F.lit(0.0)) for c, w in items), F.lit(0.0))
    den = sum((F.when(_col(c).isNotNull(), F.lit(float(w))).otherwise(F.lit(0.0)) for c, w in items), F.lit(0.0))
    return clip(F.coalesce(F.try_divide(num, F.nullif(den, F.lit(0.0))), F.lit(0.0)))


def safe_rate(num: Column, den: Column, digits: int | None = 2) -> Column:
    """``num / den * 100``; 0 when the denominator is 0 or null; optionally rounded."""
    rate = F.try_divide(num.cast("double") * F.lit(100.0), F.nullif(den.cast("double"), F.lit(0.0)))
    if digits is not None:
        rate = F.round(rate, digits)
    return F.coalesce(rate, F.lit(0.0))


def ratio_pct(num: Column, den: Column) -> Column:
    """``num / den * 100`` only when den > 0, else null (utilisation style)."""
    return F.when(den > 0, num / den * F.lit(100.0))


def financial_year_from_date(d: Column | str) -> Column:
    """April-to-March label ``YYYY-yy`` for a date; null for null."""
    d = _col(d)
    start = F.when(F.month(d) >= 4, F.year(d)).otherwise(F.year(d) - 1)
    return F.when(d.isNotNull(), F.concat(start.cast("string"), F.lit("-"),
                                          F.lpad(F.pmod(start + 1, F.lit(100)).cast("string"), 2, "0")))


def financial_year_label(supplied: Column | str, d: Column | str) -> Column:
    """A supplied non-blank label (trimmed) wins, else the label derived from the date."""
    return F.coalesce(nullif_blank(supplied), financial_year_from_date(d))


def hashed_uid(schema_types: dict[str, str], columns: Sequence[str], length: int = 20) -> Column:
    """First ``length`` hex digits of SHA-1 over ``columns`` joined by '|'.

    ``schema_types`` is ``dict(df.dtypes)``. Null is written as '' and
    fractional numbers through decimal(38,2) (so 1e7 is '10000000.00'), giving
    one canonical text whatever the engine's default number format.
    """
    parts = []
    for c in columns:
        kind = schema_types.get(c, "string")
        text = F.col(c).cast("decimal(38,2)").cast("string") if kind in ("double", "float") else F.col(c).cast("string")
        parts.append(F.coalesce(text, F.lit("")))
    return F.substring(F.sha1(F.concat_ws("|", *parts)), 1, length)


def stable_uid(*candidates: Column | str, fallback: Column | None = None) -> Column:
    """First candidate that is non-blank after trimming, trimmed and lower-cased;
    ``fallback`` (for example :func:`hashed_uid`) when every candidate is blank."""
    uid = F.lower(F.coalesce(*[nullif_blank(c) for c in candidates]))
    return uid if fallback is None else F.coalesce(uid, fallback)
