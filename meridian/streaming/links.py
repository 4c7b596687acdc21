"""Streaming link extraction: dump lines in, a distinct link table kept current.

Each arriving line is parsed exactly as in the batch job.  Distinctness across
micro-batches comes from streaming de-duplication on (src, dst), whose seen-key
state lives in the checkpoint; new links are appended through the file sink,
whose own log makes the append exactly-once.  A second query appends the
lines that are not page records to a quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meridian.operators import links as L
from meridian.sources import pages as page_io
from meridian.sources.tables import PAGE_LINES_SCHEMA
from meridian.streaming.common import read_stream, run_to_end


def line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, source, PAGE_LINES_SCHEMA, max_files_per_trigger)


def start_link_stream(lines: DataFrame, out_dir: str, policy: str = "drop"):
    parsed = L.extract_hrefs(page_io.read_page_dump(lines))
    links = L.resolve_links(L.drop_malformed(parsed, policy)).dropDuplicates(["src", "dst"])
    links_query = (links.writeStream.format("parquet").outputMode("append")
                   .option("path", f"{out_dir}/links")
                   .option("checkpointLocation", f"{out_dir}/checkpoint-links")
                   .trigger(availableNow=True).start())
    rejects_query = (page_io.page_dump_rejects(lines).writeStream.format("parquet").outputMode("append")
                     .option("path", f"{out_dir}/quarantine")
                     .option("checkpointLocation", f"{out_dir}/checkpoint-quarantine")
                     .trigger(availableNow=True).start())
    return links_query, rejects_query


def stream_page_links(spark: SparkSession, source: str, out_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Run both queries over everything available and return the link table."""
    for q in start_link_stream(line_stream(spark, source, max_files_per_trigger), out_dir):
        run_to_end(q)
    return spark.read.schema("src string, dst string").parquet(f"{out_dir}/links")
