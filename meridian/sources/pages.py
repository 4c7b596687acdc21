"""Page dumps: one ``PageName:html`` record per line, plain or compressed.

A line splits at its first colon; later colons belong to the html.  Lines
with no colon, an empty name or a ``~`` in the name are not page records and
go to a quarantine with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_dump_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Read dump files (plain text or any Hadoop codec, such as ``.bz2``) as lines.

    ``line_id`` comes from ``monotonically_increasing_id`` over the file
    splits, so it is unique within one read of the same files; persist the
    result before keying other tables on it.
    """
    return (spark.read.text(list(paths))
            .select(F.monotonically_increasing_id().alias("line_id"),
                    F.col("_metadata.file_path").alias("dump_file"),
                    F.col("value").alias("line")))


def _name() -> Column:
    return F.substring_index(F.col("line"), ":", 1)


def dump_reject_reason() -> Column:
    return (F.when(F.instr("line", ":") == 0, F.lit("no_colon"))
            .when(_name() == "", F.lit("empty_name"))
            .when(F.instr(_name(), "~") > 0, F.lit("tilde_name")))


def read_page_dump(lines: DataFrame) -> DataFrame:
    """Page records (line_id, page, html) from dump lines; names kept exactly."""
    colon = F.instr("line", ":")
    return (lines.where(dump_reject_reason().isNull())
            .select("line_id", _name().alias("page"),
                    F.col("line").substr(colon + 1, F.length("line")).alias("html")))


def page_dump_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are not page records: line_id, dump_file and the reason."""
    return (lines.withColumn("reason", dump_reject_reason())
            .where(F.col("reason").isNotNull())
            .select("line_id", "dump_file", "reason"))


def load_page_dump(lines: DataFrame, pages_path: str, quarantine_path: str) -> DataFrame:
    """Write page records and the quarantine; return the stored records."""
    read_page_dump(lines).write.mode("overwrite").parquet(pages_path)
    page_dump_rejects(lines).write.mode("overwrite").parquet(quarantine_path)
    return lines.sparkSession.read.parquet(pages_path)
