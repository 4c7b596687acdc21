"""Text reports: one line per key, as the batch jobs publish their results.

Lines are built with column expressions and written with the text writer, so
formatting runs inside the scan and nothing passes through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def number_text(c: str | Column, missing: str = "NULL") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(missing))


def keyed_lines(df: DataFrame, key: str, values: list[str | Column], value_sep: str = ", ",
                key_sep: str = "\t") -> DataFrame:
    """``key<key_sep>v1<value_sep>v2…`` lines in a single ``value`` column."""
    return df.select(F.concat_ws(key_sep, F.col(key).cast("string"),
                                 F.concat_ws(value_sep, *[number_text(v) for v in values])).alias("value"))


def write_lines(lines: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a one-column DataFrame of text lines to ``path``.

    ``single_file`` moves every line to one task; only use it for outputs with
    a proven small bound (a top-k list).
    """
    out = lines.coalesce(1) if single_file else lines
    out.write.mode("overwrite").text(path)


def write_report(df: DataFrame, path: str, key: str, values: list[str], style: str = "tab") -> None:
    """Write ``key⇥v1, v2`` (style 'tab') or ``(key,v1,v2)`` (style 'tuple') lines."""
    if style == "tab":
        lines = keyed_lines(df, key, values)
    elif style == "tuple":
        lines = df.select(F.concat(F.lit("("), F.concat_ws(",", number_text(key), *[number_text(v) for v in values]),
                                   F.lit(")")).alias("value"))
    else:
        raise ValueError(f"unknown report style {style!r}")
    write_lines(lines, path)
