"""Scalar and aggregate Column expressions.

Everything here is a plain ``pyspark.sql.functions`` composition, so it stays
inside whole-stage code generation. Casts are strict: the session runs with
ANSI SQL semantics, so a value that does not parse raises instead of turning
into NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Flag texts that mean "true" once trimmed and upper-cased; anything else,
# NULL included, is false.
TRUE_FLAGS = ("TRUE", "1", "YES")


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnOrName) -> Column:
    """Strip leading and trailing ASCII spaces only; tabs and NBSP stay."""
    return F.trim(_col(c))


def normalize_text(c: ColumnOrName, upper: bool = False) -> Column:
    """Trimmed text; blank text stays ``''``."""
    out = trim_spaces(c)
    return F.upper(out) if upper else out


def blank_to_null(c: ColumnOrName, trim: bool = True) -> Column:
    """NULL for text that is empty (after trimming spaces when ``trim``)."""
    base = trim_spaces(c) if trim else _col(c)
    return F.nullif(base, F.lit(""))


def parse_typed(c: ColumnOrName, dtype: str) -> Column:
    """Trim, treat blank as NULL, then cast strictly to ``dtype``."""
    return blank_to_null(c).cast(dtype)


def parse_int(c: ColumnOrName, dtype: str = "int") -> Column:
    """Whole number from text such as ``'12'`` or ``'12.0'``.

    Goes through a wide decimal, so ``'12.5'`` rounds half away from zero to
    13; a direct integer cast would reject the fraction.
    """
    return blank_to_null(c).cast("decimal(38,0)").cast(dtype)


def parse_bool(c: ColumnOrName) -> Column:
    """True exactly for TRUE, 1 or YES in any case and padding; else false."""
    return F.coalesce(F.upper(trim_spaces(c)).isin(*TRUE_FLAGS), F.lit(False))


def combine_date_time(d: ColumnOrName, t: ColumnOrName) -> Column:
    """Timestamp from date text and clock text; NULL if either is blank.

    Both parts are trimmed first. An overnight arrival keeps the travel date,
    so it can precede the departure.
    """
    return F.concat(blank_to_null(d), F.lit(" "), blank_to_null(t)).cast("timestamp_ntz")


def date_key(d: ColumnOrName) -> Column:
    """Integer ``yyyyMMdd`` key of a date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(k: ColumnOrName) -> Column:
    """The date an integer ``yyyyMMdd`` key encodes."""
    k = _col(k)
    return F.make_date(
        F.floor(k / 10000).cast("int"),
        F.floor((k % 10000) / 100).cast("int"),
        (k % 100).cast("int"),
    )


def date_parts(d: ColumnOrName) -> dict[str, Column]:
    """Calendar year, month, day and quarter."""
    d = _col(d)
    return {
        "calendar_year": F.year(d),
        "calendar_month": F.month(d),
        "calendar_day": F.dayofmonth(d),
        "calendar_quarter": F.quarter(d),
    }


def date_labels(d: ColumnOrName) -> dict[str, Column]:
    """Weekday number (Monday = 1), English day and month names, weekend flag."""
    d = _col(d)
    dow = (F.weekday(d) + 1).cast("int")
    return {
        "day_of_week": dow,
        "day_name": F.date_format(d, "EEEE"),
        "month_name": F.date_format(d, "MMMM"),
        "is_weekend": dow >= 6,
    }


def year_diff(d: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Calendar-year boundaries crossed from ``d`` to ``as_of``."""
    return (F.year(_col(as_of)) - F.year(_col(d))).cast("int")


def exact_age(dob: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Completed years: year difference, less one before the birthday."""
    dob, as_of = _col(dob), _col(as_of)
    md_now = F.month(as_of) * 100 + F.dayofmonth(as_of)
    md_born = F.month(dob) * 100 + F.dayofmonth(dob)
    return (year_diff(dob, as_of) - F.when(md_now < md_born, 1).otherwise(0)).cast("int")


def months_before(as_of: ColumnOrName, n: int) -> Column:
    """``as_of`` minus ``n`` calendar months, month ends clamped."""
    return F.add_months(_col(as_of), -n)


def duration_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Seconds between two zone-less timestamps, microsecond exact."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return micros.cast("double") / 1_000_000


def safe_divide(a: ColumnOrName, b: ColumnOrName, default: Column | None = None) -> Column:
    """``a / b``, NULL (or ``default``) when ``b`` is zero or NULL."""
    out = F.try_divide(_col(a), _col(b))
    return out if default is None else F.coalesce(out, default)


def ratio_half_up(num: str, den: str, scale: int = 2, precision: int = 10, lift: int = 4) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, exactly.

    ``num`` and ``den`` are SQL expressions (aggregates allowed) of exact
    numbers with at most ``lift`` decimal places. Both are scaled to whole
    decimals; the rounded quotient is ``(a - a % b) / b`` with
    ``a = 2|num|·10^scale + |den|`` and ``b = 2|den|``, a division with no
    remainder, so no intermediate rounding can move a value across a
    half-way point, and an out-of-range value raises instead of wrapping.
    NULL when ``den`` is zero or NULL.
    """
    m = 10**lift
    # Widen before scaling, so large integer sums cannot overflow a bigint.
    n = f"CAST(CAST(({num}) AS DECIMAL(38,{lift})) * {m} AS DECIMAL(38,0))"
    d = f"CAST(CAST(({den}) AS DECIMAL(38,{lift})) * {m} AS DECIMAL(38,0))"
    a = f"(2 * abs({n}) * {10**scale} + abs({d}))"
    b = f"(2 * abs({d}))"
    q = f"CAST(({a} - {a} % {b}) / {b} AS DECIMAL(38,0))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"
    scaled = f"({signed} / {10**scale})"
    return F.expr(
        f"CASE WHEN {d} = 0 OR {d} IS NULL THEN NULL "
        f"ELSE CAST({scaled} AS DECIMAL({precision},{scale})) END"
    )


def mean_half_up(name: str, scale: int = 2, precision: int = 10) -> Column:
    """Aggregate: exact mean of a numeric column, rounded half away from zero.

    NULL when the group has no non-NULL value.
    """
    return ratio_half_up(f"sum(`{name}`)", f"count(`{name}`)", scale, precision)


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate: Pearson r over the rows given; NULL on zero variance.

    Spark's ``corr`` raises on zero variance under ANSI mode; this form
    returns NULL instead.
    """
    x, y = _col(x).cast("double"), _col(y).cast("double")
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def shard_id(key: ColumnOrName, n: int) -> Column:
    """Shard label ``|key mod n| + 1`` as text; the remainder keeps the key's sign."""
    return (F.abs(_col(key) % n) + 1).cast("string")


def band(c: ColumnOrName, upper_bounds: Sequence[int], labels: Sequence[str]) -> Column:
    """Label by inclusive upper bounds; the last label takes the rest."""
    if len(labels) != len(upper_bounds) + 1:
        raise ValueError("need one more label than bounds")
    c = _col(c)
    out = F.when(c <= upper_bounds[0], labels[0])
    for bound, label in zip(upper_bounds[1:], labels[1:-1]):
        out = out.when(c <= bound, label)
    return out.otherwise(labels[-1])
