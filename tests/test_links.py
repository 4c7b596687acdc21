"""Page dump reading, href extraction and the link graph, on made-up dump lines."""

import tracemalloc

import pyarrow as pa
import pytest

from meridian.functions.hrefs import anchor_batches, scan_anchors
from meridian.operators import links as L
from meridian.sources import pages as page_io

# Made-up dump lines covering each extraction rule.
LINES = [
    (1, "A:<html><a href='./Nav.html'/><div id='bodyContent'><div><a href='./B.html'/></div>"
        "<a href='../../a/b/C.html'/><a name='x'/><a href='./B.html'/><a href='../a/User~Foo.html'/>"
        "<a href='/Foo.html'/><a href='./Foo.html#s'/></div><a href='./Out.html'/></html>"),
    (2, "B:<html><div id='BODYCONTENT'><A href='./B.html'/><a href='./A,_B.html'/>"
        "<a href='./a+b%C3%A9.html'/><a href='./100%.html'/><a href='./AC%2FDC.html'/>"
        "<a href='../U~x/Foo.html'/></div></html>"),
    (3, "D:<html><div id='bodyContent'><a href='./E.html'/><p>unclosed<a href='./F.html'/></div></html>"),
    (4, "G:<html><div id='bodyContent'>no links</div></html>"),
    (5, "a line without the separator"),
    (6, ":<html/>"),
    (7, "User~X:<html/>"),
    (8, "H:<html><div id='bodyContent'><a href='./A.html'/></div></html>"),
    (9, "Talk:X:<html><div id='bodyContent'><a href='./T.html'/></div></html>"),
    (10, "A:<html><div id='bodyContent'><a href='./I.html'/></div></html>"),
    (11, "J:<html><div id='bodyContent'><a href='./K&amp;L.html'/></div></html>"),
]

DROP_EDGES = {("A", "B"), ("A", "C"), ("A", "I"), ("B", "B"), ("B", "A,_B"), ("B", "a bé"), ("B", "100%"),
              ("B", "DC"), ("B", "Foo"), ("H", "A"), ("J", "K&amp;L")}


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame([(i, "dump-1.txt", t) for i, t in LINES], "line_id long, dump_file string, line string")


@pytest.fixture()
def parsed(lines):
    return L.extract_hrefs(page_io.read_page_dump(lines)).cache()


def test_rejects(lines):
    got = {(r.line_id, r.reason) for r in page_io.page_dump_rejects(lines).collect()}
    assert got == {(5, "no_colon"), (6, "empty_name"), (7, "tilde_name")}


def test_split_at_first_colon(lines):
    rows = {r.line_id: (r.page, r.html) for r in page_io.read_page_dump(lines).collect()}
    assert rows[9] == ("Talk", "X:<html><div id='bodyContent'><a href='./T.html'/></div></html>")
    assert len(rows) == 8


def test_scan_anchors_rules():
    hrefs, ok = scan_anchors("<r><a href='x'/><div id='bodycontent'><b><a href='y'/></b></div><a href='z'/></r>")
    assert (hrefs, ok) == (["y"], True)
    hrefs, ok = scan_anchors("<r><div id='bodyContent'><a href='1'/><br><a href='2'/></div><a href='3'/></r>")
    assert (hrefs, ok) == (["1", "2"], False)
    # '&' is escaped before parsing, so entities stay as written
    assert scan_anchors("<r><div id='bodyContent'><a href='a&b'/></div></r>") == (["a&b"], True)


def test_drop_policy_links(parsed):
    assert {(r.src, r.dst) for r in L.page_links(parsed, "drop").collect()} == DROP_EDGES


def test_partial_policy_keeps_links_before_error(parsed):
    partial = {(r.src, r.dst) for r in L.page_links(parsed, "partial").collect()}
    assert partial == DROP_EDGES | {("D", "E"), ("D", "F")}


def test_graph_shape(parsed):
    g = L.build_graph(L.page_links(parsed), L.kept_page_names(parsed))
    (stats,) = L.graph_stats(g).collect()
    assert stats.vertices == 13
    assert stats.links == len(DROP_EDGES)
    assert stats.pages == 5 and stats.missing_pages == 8
    assert stats.self_links == 1
    dangling = {r.vertex: (r.has_page, r.in_degree) for r in L.dangling_vertices(g).collect()}
    assert dangling["G"] == (True, 0)
    assert dangling["C"] == (False, 1)
    adj = {r.vertex: (r.links, r.out_degree) for r in L.adjacency(g).collect()}
    assert adj["A"] == (["B", "C", "I"], 3)
    assert adj["G"] == ([], 0)
    inl = {r.vertex: [tuple(s) for s in r.sources] for r in L.inlinks(g).collect()}
    assert inl["A"] == [("H", 1)]
    assert inl["B"] == [("A", 3), ("B", 6)]


def test_bz2_dump_round_trip(spark, tmp_dir):
    import bz2
    # Made-up pages rendered from known links into a compressed dump file.
    edges = {("P1", "P2"), ("P1", "P3"), ("P2", "P1"), ("P3", "P3"), ("P4", "P1")}
    pages = sorted({s for s, _ in edges} | {"P5"})
    lines = []
    for p in pages:
        anchors = "".join(f"<a href='../x/{d}.html'/>" for s, d in sorted(edges) if s == p)
        lines.append(f"{p}:<html><a href='../x/Nav.html'/><div id='bodyContent'>{anchors}"
                     f"<a href='../x/User~x.html'/></div></html>")
    with open(f"{tmp_dir}/dump-000.txt.bz2", "wb") as fh:
        fh.write(bz2.compress(("\n".join(lines) + "\n").encode("utf-8")))
    dump = page_io.read_dump_files(spark, f"{tmp_dir}/dump-000.txt.bz2")
    parsed = L.extract_hrefs(page_io.read_page_dump(dump))
    assert {(r.src, r.dst) for r in L.page_links(parsed).collect()} == edges
    assert {r.vertex for r in L.kept_page_names(parsed).collect()} == set(pages)


def test_href_text_stays_raw_unless_every_percent_sign_has_two_digits(spark):
    from meridian.functions.parsing import url_decode_or_raw
    cases = {"100%+cotton": "100%+cotton", "a%2Cb+c": "a,b c", "%-1x": "%-1x", "50%": "50%", "%C3%A9": "é"}
    df = spark.createDataFrame([(x,) for x in cases], "t string")
    assert {r.t: r.d for r in df.select("t", url_decode_or_raw("t").alias("d")).collect()} == cases


def test_pages_of_a_batch_are_parsed_one_at_a_time():
    # Made-up pages of 20 kB each.
    html = [f"<div id='bodyContent'><a href='./{k}.html'/>{'x' * 20_000}</div>" for k in range(1_200)] + [None]
    batch = pa.RecordBatch.from_arrays([pa.array(range(1_201)), pa.array(["p"] * 1_201), pa.array(html)], names=["line_id", "page", "html"])
    del html
    tracemalloc.start()
    found = [row for part in anchor_batches([batch]) for row in part.to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [r["line_id"] for r in found] == list(range(1_201))
    assert found[7]["hrefs"] == ["./7.html"] and not found[-1]["well_formed"]
    assert peak < 5_000_000
