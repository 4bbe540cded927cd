"""Text forms of values, packed arrays and digests.

One rendering is shared by packing, restoring and hashing, so that a value always gets the same
text: strings unchanged, integers in decimal, decimals with their full scale (``-12.30``),
timestamps as ``yyyy-MM-dd HH:mm:ss`` plus the fraction without trailing zeros, dates as
``yyyy-MM-dd``, booleans as ``true``/``false``, binary as hex and nested values as JSON.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_text(column: Column, dtype: T.DataType) -> Column:
    """Render ``column`` of type ``dtype`` as text; NULL stays NULL."""
    if isinstance(dtype, T.StringType):
        return column
    if isinstance(dtype, T.BinaryType):
        return F.hex(column)
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType, T.VariantType)):
        return F.to_json(column)
    # Spark's cast prints integers in decimal, decimals with their scale and timestamps
    # with the fraction trimmed of trailing zeros.
    return column.cast("string")


def from_text(column: Column, dtype: T.DataType) -> Column:
    """Parse text written by :func:`as_text` back into ``dtype``; exact for scalar types."""
    if isinstance(dtype, T.StringType):
        return column
    if isinstance(dtype, T.BinaryType):
        return F.unhex(column)
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.from_json(column, dtype)
    return column.cast(dtype)


def packed_values(df: DataFrame, names: Sequence[str]) -> Column:
    """One text element per named column, in the order given; NULL values stay NULL elements."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.array(*[as_text(F.col(_quote(n)), types[n]) for n in names]).cast("array<string>")


def name_array(names: Sequence[str]) -> Column:
    """The column names as a constant ``array<string>``."""
    return F.array(*[F.lit(n) for n in names]).cast("array<string>")


def digest(df: DataFrame, names: Sequence[str]) -> Column:
    """64-character lower-case hex SHA-256 over the text forms of the named columns.

    The values are encoded as a JSON array, so NULL parts, commas and quotes cannot make two
    different tuples look alike.
    """
    return F.sha2(F.to_json(packed_values(df, names)), 256)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quoted(name: str) -> Column:
    """Column by exact name, safe for names holding dots, blanks or backquotes."""
    return F.col(_quote(name))
