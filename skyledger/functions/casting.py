"""Column expressions that type loosely formatted raw values.

Raw records are parsed into ``VARIANT`` values so a JSON number stays distinct from a
numeric string. Every helper here is a pure Spark expression: it runs inside whole-stage
code generation where Spark allows it and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, decimal point and exponent (ASCII digits only).
DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An integer literal: optional sign, then ASCII digits.
INTEGER_LITERAL = r"^[+-]?[0-9]+$"
# Leading or trailing white space of any Unicode kind (spaces, tabs, no-break spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_NUMBER_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
_INTEGRAL_DECIMAL_KIND = r"^DECIMAL\([0-9]+,0\)$"
_TYPED_AT_ONCE = 4  # values of a record that one step types


def strip_unicode(c: Column) -> Column:
    """Remove surrounding white space of any Unicode kind; ``trim`` only removes spaces."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def variant_kind(v: Column) -> Column:
    """Type name of a variant value (``STRING``, ``BIGINT``, ``DECIMAL(3,0)``, ``VOID`` ...)."""
    return F.schema_of_variant(v)


def is_json_number(v: Column) -> Column:
    return F.coalesce(variant_kind(v).rlike(_NUMBER_KIND), F.lit(False))


def is_json_string(v: Column) -> Column:
    return F.coalesce(variant_kind(v) == F.lit("STRING"), F.lit(False))


def string_content(v: Column) -> Column:
    """Content of a JSON string value, null for any other kind."""
    return F.when(is_json_string(v), F.try_variant_get(v, "$", "string"))


def null_if_nan(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def _double_rule(v: Column, is_number: Column, text: Column) -> Column:
    return F.when(is_number, null_if_nan(F.try_variant_get(v, "$", "double"))).when(
        text.rlike(DECIMAL_LITERAL), null_if_nan(text.try_cast("double"))
    )


def _long_rule(v: Column, is_number: Column, text: Column) -> Column:
    return F.when(is_number, F.try_variant_get(v, "$", "bigint")).when(
        text.rlike(INTEGER_LITERAL), text.try_cast("bigint")
    )


def variant_to_double(v: Column) -> Column:
    """Strict float typing: a JSON number as is (NaN is missing); a string, trimmed, only
    when it is a plain decimal literal; anything else (``"-"``, ``""``, ``"12,5"``,
    ``"nan"``, booleans) is null."""
    return _double_rule(v, is_json_number(v), strip_unicode(string_content(v)))


def variant_to_long(v: Column) -> Column:
    """Strict integer typing: a JSON number truncates toward zero (NaN and infinity are
    null); a string, trimmed, must be an integer literal (``"270.0"`` is null)."""
    return _long_rule(v, is_json_number(v), strip_unicode(string_content(v)))


def variant_to_text(v: Column) -> Column:
    """A value as text: a JSON string's content unchanged, a number as its JSON text
    (``270.0`` keeps its point, NaN is ``NaN``), null when absent or JSON null."""
    kind = variant_kind(v)
    as_text = v.cast("string")
    return (
        F.when(kind == "STRING", F.try_variant_get(v, "$", "string"))
        .when(kind.rlike(_INTEGRAL_DECIMAL_KIND), F.concat(as_text, F.lit(".0")))
        .when(is_json_number(v) | (kind == "BOOLEAN"), as_text)
        .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.to_json(v))
    )


def text_to_double(c: Column) -> Column:
    """Strict float typing of text cells (CSV payloads): trimmed decimal literal or null."""
    text = strip_unicode(c)
    return F.when(text.rlike(DECIMAL_LITERAL), null_if_nan(text.try_cast("double")))


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """The Gregorian date of three integer parts, null when a part is missing or the
    date does not exist (30 February, day 0, month 13)."""
    in_range = year.between(1, 9999) & month.between(1, 12) & day.between(1, 31)
    ts = F.try_make_timestamp_ntz(
        years=year.cast("int"), months=month.cast("int"), days=day.cast("int"),
        hours=F.lit(0), mins=F.lit(0), secs=F.lit(0),
    )
    return F.when(in_range, ts.cast("date"))


def whole_number(c: Column) -> Column:
    """A double as a long when it holds a whole number, else null."""
    return F.when((c == F.floor(c)) & c.between(-9.2e18, 9.2e18), c.cast("bigint"))


def _typed(how: str, v: Column, kind: Column, text: Column) -> Column:
    """A raw value typed as ``how`` asks, from its kind and trimmed string content."""
    number = F.coalesce(kind.rlike(_NUMBER_KIND), F.lit(False))
    if how == "double":
        return _double_rule(v, number, text)
    if how == "long":
        return _long_rule(v, number, text)
    if how == "text":
        return variant_to_text(v)
    if how == "string":
        return F.when(F.length(text) > 0, text)
    if how == "station_text":
        return F.when(F.length(text) > 0, text).when(number, variant_to_text(v))
    raise ValueError(how)


def typed_values(df, specs, keep=()):
    """Type several raw values of a record map in staged projections.

    ``specs`` lists ``(name, raw_key, how)`` with ``how`` one of ``double``, ``long``,
    ``text``, ``string`` (non-blank trimmed string content only) or ``station_text``
    (trimmed string content, or a number's JSON text). Each raw value is looked up once, its
    kind and trimmed string content are computed once, and only then typed; nesting the
    helpers above instead repeats the lookups in every branch and bloats generated code.
    ``keep`` columns pass through unchanged. A few values are typed per step, since the JVM
    interprets a generated method of more than 8000 bytes instead of compiling it.
    """
    names, values = [name for name, _, _ in specs], [f"_v{i}" for i in range(len(specs))]
    staged = df.select(*keep, *[F.try_element_at(F.col("rec"), F.lit(key)).alias(v) for v, (_, key, _) in zip(values, specs)])
    for start in range(0, len(specs), _TYPED_AT_ONCE):
        end = start + _TYPED_AT_ONCE
        passed = [*keep, *names[:start], *values[end:]]
        parts, out = [], []
        for i, (name, _, how) in list(enumerate(specs))[start:end]:
            v, kind, text = F.col(f"_v{i}"), F.col(f"_k{i}"), F.col(f"_s{i}")
            parts += [
                v,
                variant_kind(v).alias(f"_k{i}"),
                strip_unicode(F.when(variant_kind(v) == "STRING", F.try_variant_get(v, "$", "string"))).alias(f"_s{i}"),
            ]
            out.append(_typed(how, v, kind, text).alias(name))
        # Emit the typed values through a one-element generator: filters on them (the daily
        # rules) then stay above it instead of being pushed down and inlined into one
        # predicate that repeats every typing expression.
        staged = staged.select(*passed, *parts).select(*passed, F.inline(F.array(F.struct(*out))))
    return staged.select(*keep, *names)
