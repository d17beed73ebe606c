"""Column expressions that read indicator text as exact numbers.

Feeds deliver every value as text: ``2804``, ``3,184``, ``12.5%``,
``▲3.2%``, ``--``. These expressions turn such text into
``decimal(38,12)`` values, JVM-side, so they stay inside whole-stage code
generation. A value is produced only when the text denotes a number that
``decimal(38,12)`` holds exactly; rounding never happens silently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from weekdelta.catalog import FALL_COLOR, RISE_COLOR

VALUE_TYPE = "decimal(38,12)"
SCALE = 12

# Unicode White_Space characters, written so that both Java and RE2 read them.
WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# A plain decimal number with an optional exponent.
NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def trim_ws(c: Column) -> Column:
    """Strip leading and trailing Unicode white space."""
    return F.regexp_replace(c, f"^{WS}+|{WS}+$", "")


def exact_decimal(number: Column, shift: int | Column = 0) -> Column:
    """``number`` (text matching NUMBER) times 10**shift, or NULL when not exact.

    The decimal point is moved through the exponent, so dividing by 100 is
    exact. A result needing more than 12 fractional digits, or more than 26
    integer digits, is NULL.
    """
    sign = F.regexp_extract(number, r"^([+-]?)", 1)
    mantissa = F.regexp_extract(number, r"^[+-]?([0-9]*\.?[0-9]*)", 1)
    whole = F.regexp_extract(mantissa, r"^([0-9]*)", 1)
    frac = F.regexp_extract(mantissa, r"\.([0-9]*)$", 1)
    exp_text = F.regexp_extract(number, r"[eE]([+-]?[0-9]+)$", 1)
    given = F.when(exp_text == "", F.lit(0)).otherwise(exp_text.try_cast("int"))
    # No text is long enough for an exponent beyond this to give a value that fits.
    exp = F.when(given.between(-1_000_000, 1_000_000), given) + (shift if isinstance(shift, Column) else F.lit(shift))
    digits = F.concat(whole, frac)
    trailing_zeros = F.length(digits) - F.length(F.regexp_replace(digits, "0+$", ""))
    is_zero = digits.rlike("^0*$")
    needed_scale = F.length(frac) - exp - trailing_zeros
    text = F.concat(sign, mantissa, F.lit("E"), exp.cast("string"))
    return F.when(is_zero, F.lit(0).cast(VALUE_TYPE)).when(needed_scale <= SCALE, text.try_cast(VALUE_TYPE))


# Ordinary decimals that the target type holds exactly: cast without further checks.
_PLAIN = r"^[+-]?[0-9]{1,16}(?:\.[0-9]{0,10})?$"
_PLAIN_PERCENT = _PLAIN[:-1] + "%$"


def percent_value(raw: Column) -> Column:
    """Fraction for percent text such as ``12.5%`` or ``12 %``; NULL otherwise.

    The trimmed text must end in ASCII ``%``. The first ``%`` is removed and
    the longest leading number is read, so ``1,234.5%`` gives 0.01.
    """
    t = trim_ws(raw)
    without_first = F.regexp_replace(t, r"^([^%]*)%", "$1")
    lead = F.regexp_extract(F.regexp_replace(without_first, f"^{WS}+", ""), f"^({NUMBER})", 1)
    fast = (lead.try_cast("decimal(26,10)") * F.lit(0.01).cast("decimal(3,2)")).cast(VALUE_TYPE)
    value = F.when(lead.rlike(_PLAIN), fast).when(lead != "", exact_decimal(lead, -2))
    return F.when(t.endswith("%"), value).cast(VALUE_TYPE)


def plain_value(raw: Column) -> Column:
    """The number a whole trimmed text spells, or NULL."""
    t = trim_ws(raw)
    return (F.when(t.rlike(_PLAIN), t.try_cast(VALUE_TYPE))
            .when(t.rlike(f"^{NUMBER}$"), exact_decimal(t)).cast(VALUE_TYPE))


def metric_value(raw: Column, is_percent) -> Column:
    """Numeric value of a metric cell: percent text first (percent metrics), then plain numbers.

    Most cells are ordinary numbers or hold no digit at all; they are told first, since one match settles them.
    """
    flag = is_percent if isinstance(is_percent, Column) else F.lit(bool(is_percent))
    fraction = F.translate(raw, "%", "").try_cast("decimal(26,10)") * F.lit(0.01).cast("decimal(3,2)")
    return (F.when(raw.rlike(_PLAIN), raw.try_cast(VALUE_TYPE))
            .when(~raw.rlike("[0-9]"), F.lit(None).cast(VALUE_TYPE))
            .when(flag & raw.rlike(_PLAIN_PERCENT), fraction.cast(VALUE_TYPE))
            .otherwise(F.coalesce(F.when(flag, percent_value(raw)), plain_value(raw))))


# Full-width characters that number texts use, and their ASCII forms.
_FULL_WIDTH = ("０１２３４５６７８９＋－，．％", "0123456789+-,.%")
# Ordinary decimals to the last character, so that no white space is left to trim.
_ORDINARY = _PLAIN[:-1] + r"\z"
_ORDINARY_PERCENT = _PLAIN[:-1] + r"%?\z"
_GROUPED = r"[+▲-]?(?:(?:[0-9]+|[0-9]{1,3}(?:,[0-9]{3})+)\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def meant_value(raw: Column, is_percent) -> Column:
    """The number that a page meant, or NULL.

    Full-width characters count as ASCII, ``▲`` is a minus sign and commas may
    group the whole part in threes. A percent metric is divided by 100 whether
    or not ``%`` follows; no other metric may have one.

    Most cells are ordinary numbers or hold no digit at all. They are told by one match each, which costs a
    fraction of the full reading.
    """
    flag = is_percent if isinstance(is_percent, Column) else F.lit(bool(is_percent))
    fraction = F.translate(raw, "%", "").try_cast("decimal(26,10)") * F.lit(0.01).cast("decimal(3,2)")
    return (F.when(~flag & raw.rlike(_ORDINARY), raw.try_cast(VALUE_TYPE))
            .when(flag & raw.rlike(_ORDINARY_PERCENT), fraction.cast(VALUE_TYPE))
            .when(~raw.rlike("[0-9０-９]"), F.lit(None).cast(VALUE_TYPE))
            .otherwise(_any_meant_value(raw, flag)))


def _any_meant_value(raw: Column, flag: Column) -> Column:
    t = trim_ws(F.translate(raw, *_FULL_WIDTH))
    body = F.when(flag, F.regexp_replace(t, f"{WS}*%$", "")).otherwise(t)
    number = F.translate(body, "▲,", "-")
    fast = number.try_cast("decimal(26,10)")
    value = (F.when(~number.rlike(_PLAIN), exact_decimal(number, F.when(flag, -2).otherwise(0)))
             .when(flag, (fast * F.lit(0.01).cast("decimal(3,2)")).cast(VALUE_TYPE))
             .otherwise(fast.cast(VALUE_TYPE)))
    return F.when(body.rlike(f"^{_GROUPED}$"), value).cast(VALUE_TYPE)


def typed_metrics(panel, catalog):
    """The panel with each catalog metric replaced by its exact value.

    One lambda parses all metrics of a row, which keeps generated code small
    however many metrics the catalog has.
    """
    names = catalog.names
    flags = F.array(*[F.lit(m.percent) for m in catalog.metrics])
    raws = F.array(*[F.col(m).cast("string") for m in names])
    values = F.transform(raws, lambda x, i: metric_value(x, F.element_at(flags, i + 1)))
    rest = [c for c in panel.columns if c not in names]
    keep_before = [c for c in rest if panel.columns.index(c) < panel.columns.index(names[0])]
    keep_after = [c for c in rest if c not in keep_before]
    return (panel.withColumn("_values", values)
            .select(*keep_before, *[F.col("_values")[i].alias(m) for i, m in enumerate(names)],
                    *keep_after))


def display_text(value: Column, raw: Column) -> Column:
    """At most two decimals, halves away from zero, no trailing zeros; raw text otherwise."""
    rounded = F.round(value, 2).cast("decimal(38,2)").cast("string")
    return F.when(value.isNotNull(), F.regexp_replace(rounded, r"\.00$|0$", "")).otherwise(raw)


def direction(value: Column, prev: Column) -> Column:
    """``up`` or ``down`` when both values are present and differ strictly."""
    both = value.isNotNull() & prev.isNotNull()
    return F.when(both & (value > prev), "up").when(both & (value < prev), "down")


def direction_color(direction_col: Column) -> Column:
    return (F.when(direction_col == "up", RISE_COLOR)
            .when(direction_col == "down", FALL_COLOR))


def as_text(c: Column) -> Column:
    """Text for a sheet cell: NULL becomes empty text."""
    return F.coalesce(c.cast("string"), F.lit(""))
