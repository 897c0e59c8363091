"""Projection operators: constants, renames, drops, message shaping, previews.

Each operator is one projection (or a top-k for previews), so Catalyst keeps the
whole chain inside a single whole-stage-codegen span with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.crypto import SECRET_NAME
from ..functions.text import delimited_line

PREVIEW_ROWS = 20


def add_constant(df: DataFrame, name: str, value, data_type: str | None = None) -> DataFrame:
    """Add a constant column; an existing column of the same name (matched
    without case) keeps its position and name and takes the constant."""
    const = F.lit(value)
    if data_type is not None:
        const = const.cast(data_type)
    existing = [c for c in df.columns if c.lower() == name.lower()]
    if not existing:
        return df.select(*[F.col(f"`{c}`") for c in df.columns], const.alias(name))
    return df.select(
        *[const.alias(c) if c.lower() == name.lower() else F.col(f"`{c}`") for c in df.columns]
    )


def resolve_renames(
    columns: Sequence[str],
    entries: Iterable[tuple[int, str, str | None]],
) -> list[str]:
    """Output names for ``columns`` under raw mapping entries
    ``(ordinal, source, target)``.

    Entries with a NULL target or naming the reserved ``key`` are ignored; a
    source matches a column without case, and for each source only the
    remaining entry with the lowest ordinal counts; absent sources do nothing.
    All renames apply at once to the original names, so ``a->b, b->a`` swaps
    and ``a->b, b->c`` gives ``(b, c)``.
    """
    first: dict[str, str] = {}
    for ordinal, source, target in sorted(entries, key=lambda e: e[0]):
        if source is None or target is None:
            continue
        if source.lower() == SECRET_NAME or target.lower() == SECRET_NAME:
            continue
        first.setdefault(source.lower(), target)
    return [first.get(c.lower(), c) for c in columns]


def rename_columns(df: DataFrame, entries: Iterable[tuple[int, str, str | None]]) -> DataFrame:
    """Rename simultaneously; positions and values are unchanged."""
    return df.toDF(*resolve_renames(df.columns, entries))


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Remove columns; absent names are ignored."""
    return df.drop(*names)


def preview(df: DataFrame, order_by: Sequence[str | Column], n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows in a repeatable order.  Planned as a top-k
    (``TakeOrderedAndProject``): each task keeps its best ``n`` rows, so no
    full sort or shuffle of the input happens."""
    return df.orderBy(*order_by).limit(n)


def kafka_records(
    df: DataFrame,
    key_column: str = "uuid",
    delimiter: str = ";",
    skip_nulls: bool = False,
) -> DataFrame:
    """Shape rows as topic messages: ``key`` is the key column as text (NULL
    stays NULL), ``value`` all columns joined by ``delimiter``, key included."""
    if key_column not in df.columns:
        raise ValueError(f"key column {key_column!r} is not among {df.columns}")
    return df.select(
        F.col(f"`{key_column}`").cast("string").alias("key"),
        delimited_line([F.col(f"`{c}`") for c in df.columns], delimiter, skip_nulls).alias("value"),
    )


def delimited_lines(df: DataFrame, delimiter: str, skip_nulls: bool = False) -> DataFrame:
    """One string column holding all columns joined by ``delimiter``, named by
    the joined header.  No quoting: use CSV or JSON for free text."""
    name = delimiter.join(df.columns)
    return df.select(
        delimited_line([F.col(f"`{c}`") for c in df.columns], delimiter, skip_nulls).alias(name)
    )
