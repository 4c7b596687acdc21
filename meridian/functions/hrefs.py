"""Anchor extraction from page html with a streaming XML parser.

This is the one place where Python looks at rows: Spark's ``xpath`` fails the
whole query on a single ill-formed page and cannot report how far a page was
well-formed.  The standard-library expat parser (external entities off) does
both, and it is run over Arrow batches inside ``mapInArrow`` so rows move in
columnar batches, not one at a time.  Decoding and matching the hrefs stays in
Spark column expressions.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle

# Ship this module's functions to executors by value, so Python workers need
# only the standard library and PyArrow, not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CONTAINER_TAG = "div"
CONTAINER_ID = "bodycontent"
# Pages whose hrefs a worker gathers before it hands them on.
PAGES_AT_ONCE = 500


def scan_anchors(html: str, container_tag: str = CONTAINER_TAG,
                 container_id: str = CONTAINER_ID) -> tuple[list[str], bool]:
    """Hrefs of ``<a>`` elements inside the container, and whether the html is well-formed.

    Every ``&`` is escaped first, so entities stay undecoded text.  Tag names
    and the container id compare case-blind; attribute names are exact.  For
    an ill-formed document the hrefs are those of anchors the parser reached
    before its first error.
    """
    hrefs: list[str] = []
    open_is_container: list[bool] = []
    inside = 0

    def start(name: str, attrs: dict[str, str]) -> None:
        nonlocal inside
        lname = name.lower()
        is_container = lname == container_tag and (attrs.get("id") or "").lower() == container_id
        open_is_container.append(is_container)
        if is_container:
            inside += 1
        elif inside and lname == "a":
            href = attrs.get("href")
            if href is not None:
                hrefs.append(href)

    def end(_name: str) -> None:
        nonlocal inside
        if open_is_container.pop():
            inside -= 1

    parser = expat.ParserCreate()
    parser.StartElementHandler = start
    parser.EndElementHandler = end
    try:
        parser.Parse(html.replace("&", "&amp;"), True)
        well_formed = True
    except expat.ExpatError:
        well_formed = False
    return hrefs, well_formed


HREF_BATCH_SCHEMA = "line_id long, page string, hrefs array<string>, well_formed boolean"


def anchor_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: (line_id, page, html) batches to (line_id, page, hrefs, well_formed).

    Beside its Arrow batch a worker holds the html of one page and the hrefs of
    ``PAGES_AT_ONCE``, however many pages a batch has.
    """
    for whole in batches:
        for first in range(0, whole.num_rows, PAGES_AT_ONCE):
            batch = whole.slice(first, PAGES_AT_ONCE)
            found = [scan_anchors(h.as_py()) if h.is_valid else ([], False) for h in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("line_id"), batch.column("page"),
                 pa.array([f[0] for f in found], type=pa.list_(pa.string())),
                 pa.array([f[1] for f in found], type=pa.bool_())],
                names=["line_id", "page", "hrefs", "well_formed"])
