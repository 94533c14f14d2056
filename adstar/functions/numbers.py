"""Parsers for the text measures found in the three kinds of input.

Each parser returns a Column of ``decimal(28,8)`` (or ``bigint`` for counts) and never
raises under ANSI mode: unreadable input becomes 0 through ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adstar.functions.text import trim_ws

WORK_DECIMAL = "decimal(28,8)"
MONEY = "decimal(18,4)"

# A decimal literal at the start of a text, as a JavaScript parseFloat reads it.
_LEADING_DECIMAL = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)"
# An integer at the start of a text, as parseInt reads it.
_LEADING_INTEGER = r"^\s*([+-]?\d+)"
# Type names that schema_of_variant reports for JSON numbers.
_VARIANT_NUMBER = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"


def _to_decimal(text: Column) -> Column:
    return text.try_cast(WORK_DECIMAL)


def insight_number(col: Column | str) -> Column:
    """Insights metric text: ',' is a thousands mark. Null or unreadable is 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(_to_decimal(F.replace(c, F.lit(","), F.lit(""))), F.lit(0).cast(WORK_DECIMAL))


def insight_number_or_null(col: Column | str) -> Column:
    """As :func:`insight_number`, but a null input stays null (junk is still 0)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), insight_number(c))


def export_number(col: Column | str) -> Column:
    """Spreadsheet export cell in Vietnamese format: '.' groups thousands, ',' is the
    decimal mark. The cell is trimmed first; blank, unreadable or non-finite is 0."""
    c = F.col(col) if isinstance(col, str) else col
    text = F.replace(F.replace(trim_ws(F.coalesce(c, F.lit(""))), F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return F.coalesce(_to_decimal(text), F.lit(0).cast(WORK_DECIMAL))


def export_count(col: Column | str) -> Column:
    """Count cell of a spreadsheet export: :func:`export_number` truncated toward zero."""
    return F.coalesce(export_number(col).try_cast("bigint"), F.lit(0).cast("bigint"))


def is_json_number(value_type: Column) -> Column:
    """True when a ``schema_of_variant`` type name denotes a JSON number."""
    return value_type.rlike(_VARIANT_NUMBER)


def posted_money(text: Column, value_type: Column) -> Column:
    """Money field of a posted JSON row.

    ``text`` is the field rendered as text and ``value_type`` its variant type name. A
    JSON number is kept. A string loses every '.', its first ',' becomes '.', and its
    longest leading decimal is read. Null, '', absent or unreadable is 0.
    """
    as_string = F.regexp_replace(F.replace(text, F.lit("."), F.lit("")), r"^([^,]*),", "$1.")
    lead = F.regexp_extract(as_string, _LEADING_DECIMAL, 1)
    parsed = F.when(is_json_number(value_type), _to_decimal(text)).when(
        value_type == "STRING", F.when(lead != "", _to_decimal(lead))
    )
    return F.coalesce(parsed, F.lit(0).cast(WORK_DECIMAL))


def posted_count(text: Column, value_type: Column) -> Column:
    """Count field of a posted JSON row: a number's integer part, a string's leading
    integer, else 0."""
    lead = F.regexp_extract(text, _LEADING_INTEGER, 1)
    parsed = F.when(is_json_number(value_type), _to_decimal(text).try_cast("bigint")).when(
        value_type == "STRING", F.when(lead != "", lead.try_cast("bigint"))
    )
    return F.coalesce(parsed, F.lit(0).cast("bigint"))


def money(col: Column) -> Column:
    """Round half up to cents and store as ``decimal(18,4)``; see :func:`storable`."""
    return storable(F.round(col, 2))


def storable(col: Column) -> Column:
    """An amount as ``decimal(18,4)``. One too large for it counts as unreadable, so 0;
    null stays null."""
    return F.when(col.isNotNull(), F.coalesce(col.try_cast(MONEY), F.lit(0).cast(MONEY)))


def ratio(numerator: Column, denominator: Column, scale: float = 1.0) -> Column:
    """``numerator * scale / denominator`` as double, null when the divisor is 0 or null."""
    num = numerator.cast("double") * F.lit(scale) if scale != 1.0 else numerator.cast("double")
    return F.try_divide(num, F.when(denominator != 0, denominator.cast("double")))


def growth(current: Column, previous: Column) -> Column:
    """Percent change; exactly 100 when the previous value is 0 or null."""
    prev = previous.cast("double")
    return F.when(F.coalesce(prev, F.lit(0.0)) == 0, F.lit(100.0)).otherwise(
        (current.cast("double") - prev) / prev * 100.0
    )
