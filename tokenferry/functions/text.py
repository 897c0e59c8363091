"""String-building column functions used by the column operators and sinks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_columns(cols: Sequence[Column | str], separator: str) -> Column:
    """Join columns in order with ``separator``; any NULL part gives NULL.

    Unlike ``concat_ws``, which skips NULLs, this keeps the positions honest.
    """
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(separator))
        parts.append((F.col(c) if isinstance(c, str) else c).cast("string"))
    return F.concat(*parts)


def delimited_line(cols: Sequence[Column | str], delimiter: str, skip_nulls: bool = False) -> Column:
    """All columns joined by ``delimiter`` with no quoting.

    A NULL becomes an empty field so every line has the same field count;
    ``skip_nulls=True`` drops NULL fields instead, as ``concat_ws`` does.
    """
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    if skip_nulls:
        return F.concat_ws(delimiter, *values)
    return F.concat_ws(delimiter, *[F.coalesce(v, F.lit("")) for v in values])


def last_extension(path: Column | str) -> Column:
    """Lower-cased text after the last '.' of the path's base name ('' if none)."""
    p = F.col(path) if isinstance(path, str) else path
    base = F.element_at(F.split(p, "/"), -1)
    return F.when(base.contains("."), F.lower(F.element_at(F.split(base, r"\."), -1))).otherwise(F.lit(""))


def base_name(path: Column | str) -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.element_at(F.split(p, "/"), -1)
