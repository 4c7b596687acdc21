"""Main text of web pages by a minimum cut.

A page is a row of blocks, the runs of text between block-level tags.  Each block
has a cost of being called content and a cost of being called boilerplate: what the
elements around it say, and what a classifier says about its words, links and
ending.  The classifier learns from pages whose markup tells articles from
furniture, and so judges the text of pages that don't say.  Neighbouring blocks and
blocks that share much of their path in the document cost something if they get
different labels.  The cheapest labelling is a minimum cut between a source and a
sink.
"""

from __future__ import annotations

import re
from collections import deque
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.common import read_table

#: Tags without text of their own to show.
HIDDEN = frozenset("head script style noscript template iframe object svg math canvas audio video map "
                   "textarea select option datalist button".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that run inside a line of text; all others begin a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q "
                   "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: What a document's head may hold; anything else ends a head whose end tag is left out.
HEAD_TAGS = frozenset("head title base link meta script style noscript template".split())
#: Tags that an opening tag of the same kind closes.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
BOILERPLATE_TAGS = frozenset("nav aside footer form menu dialog header".split())
BOILERPLATE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu".split())
#: Words in class and id names of page furniture; whole words, then beginnings.
BOILERPLATE_WORDS = frozenset("ad ads adbox alert banner bottombar byline consent copyright dialog disclaimer disqus gdpr "
                              "header legal login masthead meta modal notice notification overlay pager pagination "
                              "paywall popup promo recommended related reply replies search signup skip tags "
                              "teaser toolbar topbar tracking widget".split())
BOILERPLATE_BEGINNINGS = ("advert", "breadcrumb", "comment", "cookie", "footer", "menu", "nav", "newsletter", "share",
                          "sharing", "sidebar", "social", "sponsor", "subscri")
CONTENT_WORDS = frozenset("article body content entry main post story text".split())

#: Beginnings of names that hold what readers write, which is never the article.
READERS_BEGINNINGS = ("comment", "disqus", "repl")

#: Cost in favour of content (positive) or boilerplate (negative) for what is around a block.
IN_BOILERPLATE, IN_ARTICLE, IN_CONTENT_NAME = -9.0, 4.0, 2.0
#: The most that a block's own text weighs: less than an article or furniture around it.
MOST_FOR_TEXT = 3.0
#: Weights of a text's features before anything is learned: any text, its words (up to 20 count),
#: the share of it in links, and an end mark.
UNTAUGHT = (0.2, 2.0, -4.0, 0.0)
#: Pages that the weights are learned from, about.
TRAINING_PAGES = 5_000
#: How strongly the weights are held to the untaught ones.
HOLD = 0.01
#: Cost of different labels for neighbours, and for blocks that share their whole path.
NEIGHBOUR, SAME_PATH = 0.3, 0.9

_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _evidence(tag: str, attrs: list[tuple[str, str | None]]) -> tuple[float, int]:
    """What an element says about the text inside it, and whether it is named like
    furniture: 0 for no, 1 if it is named like content too, 2 for yes."""
    given = {k: v or "" for k, v in attrs}
    names = {x.lower() for x in _NAME.findall(f"{given.get('class', '')} {given.get('id', '')}")} if given else ()
    content = any(x in CONTENT_WORDS for x in names)
    named = 0
    if any(x in BOILERPLATE_WORDS or x.startswith(BOILERPLATE_BEGINNINGS) for x in names):
        named = 1 if content and not any(x.startswith(READERS_BEGINNINGS) for x in names) else 2
    if tag in ("article", "main"):
        return IN_ARTICLE, named
    if (tag in BOILERPLATE_TAGS or given.get("role") in BOILERPLATE_ROLES or "hidden" in given
            or given.get("aria-hidden") == "true" or "display:none" in given.get("style", "").replace(" ", "")):
        return IN_BOILERPLATE, named
    # Names of the outermost elements tell about the layout of the whole page.
    return IN_CONTENT_NAME if content else 0.0, 0 if tag in ("html", "body") else named


class _Blocks(HTMLParser):
    """Collects (text, characters in links, innermost block-level element) of every block."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int]] = []
        self._open: list[tuple[str, int, int]] = []  # tag, number, number of the innermost block-level element
        # Tag, number of the element around it, evidence and furniture name; number 0 is the page.
        self._elements: list[tuple[str, int, float, int]] = [("", 0, 0.0, 0)]
        #: For every element the block-level one around it, and how many of those there are.
        self.parent, self.depth = [0], [0]
        self._text: list[str] = []
        self._linked = self._hidden = self._links = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((text, self._linked, self._open[-1][2] if self._open else 0))
        self._text, self._linked = [], 0

    def _end_head(self) -> None:
        for k, (tag, *_) in enumerate(self._open):
            if tag == "head":
                self._close(k)
                break

    def handle_starttag(self, tag, attrs):
        if tag == "body" or self._open and self._open[-1][0] == "head" and tag not in HEAD_TAGS:
            self._end_head()
        if tag not in INLINE:
            self._end_block()
        elif tag == "br":
            self._text.append(" ")
        if tag in VOID:
            return
        if tag in SELF_CLOSING:
            for k in range(len(self._open) - 1, -1, -1):
                if self._open[k][0] == tag:
                    self._close(k)
                    break
                if self._open[k][0] not in INLINE:
                    break
        _, around, block = self._open[-1] if self._open else ("", 0, 0)
        number = len(self._elements)
        self._open.append((tag, number, block if tag in INLINE else number))
        self.parent.append(block)
        self.depth.append(self.depth[block] + 1)
        self._elements.append((tag, around, *_evidence(tag, attrs)))
        self._hidden += tag in HIDDEN
        self._links += tag == "a"

    def _close(self, k: int) -> None:
        for tag, *_ in self._open[k:]:
            self._hidden -= tag in HIDDEN
            self._links -= tag == "a"
        del self._open[k:]

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self._end_block()
        for k in range(len(self._open) - 1, -1, -1):
            if self._open[k][0] == tag:
                self._close(k)
                break
            if tag in INLINE and self._open[k][0] not in INLINE:
                break  # a stray end tag does not close the block around it

    def handle_data(self, data):
        if self._open and self._open[-1][0] == "head" and data.strip():
            self._end_head()
        if not self._hidden:
            self._text.append(data)
            if self._links:
                self._linked += len(data.strip())

    def found(self, page: str) -> list[tuple[str, int, float, int]]:
        """(text, characters in links, evidence, innermost block-level element) of every block."""
        self.feed(page)
        self.close()
        self._end_block()
        inside = self._inside()
        return [(text, linked, inside[k], k) for text, linked, k in self.blocks]

    def _inside(self) -> list[float]:
        """Evidence for the text of every element, from it and the elements around it."""
        wrappers = self._wrappers() if any(x[3] or x[0] == "form" for x in self._elements) else set()
        inside, furniture = [0.0], [False]
        for k, (tag, around, said, named) in enumerate(self._elements[1:], 1):
            if k in wrappers:
                said = 0.0 if tag == "form" else said
            elif named and tag not in ("article", "main"):
                said = IN_BOILERPLATE
            outer = inside[around]
            # Furniture stays furniture, but a form or header may wrap a whole article.
            wrapped = tag in ("article", "main") and not furniture[around]
            inside.append(said if wrapped or said == IN_BOILERPLATE else outer if outer == IN_BOILERPLATE else max(said, outer))
            furniture.append(furniture[around] or said == IN_BOILERPLATE and tag not in ("form", "header"))
        return inside

    def _wrappers(self) -> set[int]:
        """Elements whose tag or name tells about the layout, as in "with-sidebar".

        They are those around a main part and around the longest article, in a main
        part if there is one.  Shorter articles do not count: comments and teasers are
        often marked up as articles too.  A form, or an element named like content and
        like furniture, is one if it holds more than half of the page's text.
        """
        length = [0] * len(self._elements)
        for text, _, k in self.blocks:
            length[k] += len(text)
        for k in range(len(length) - 1, 0, -1):
            length[self._elements[k][1]] += length[k]
        in_main, mains, articles = [False], [], []
        for k, (tag, around, _, named) in enumerate(self._elements[1:], 1):
            in_main.append(in_main[around] or tag == "main" and length[k] > 0)
            if tag == "main" and length[k]:
                mains.append(k)
            elif tag == "article" and not named:
                articles.append(k)
        articles = [k for k in articles if in_main[k] or not mains]
        found = {k for k, x in enumerate(self._elements) if (x[0] == "form" or x[3] == 1) and 2 * length[k] > length[0]}
        passed = set()
        for k in [*mains, *sorted(articles, key=length.__getitem__)[-1:]]:
            while (k := self._elements[k][1]) and k not in passed:
                passed.add(k)
        # A form around an article needs no help, and its other text is no article.
        return found | {k for k in passed if self._elements[k][0] != "form"}


def minimum_cut(gain: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Labels that lose the least: a node loses |gain| if it is not labelled by the
    sign of its gain, and an edge its weight if its ends differ.

    Nodes whose gain outweighs all their edges are settled first and pass their
    label on to the neighbours' gains; a maximum flow settles the rest.
    """
    near: list[dict[int, float]] = [{} for _ in gain]
    for (i, j), weight in edges.items():
        near[i][j] = near[i].get(j, 0.0) + weight
        near[j][i] = near[j].get(i, 0.0) + weight
    gain, label = list(gain), [None] * len(gain)
    queue = deque(range(len(gain)))
    while queue:
        i = queue.popleft()
        if label[i] is None and abs(gain[i]) >= sum(near[i].values()):
            label[i] = gain[i] > 0
            for j, weight in near[i].items():
                del near[j][i]
                gain[j] += weight if label[i] else -weight
                queue.append(j)
    for i in range(len(gain)):
        if label[i] is None:
            piece, queue = {i}, deque([i])
            while queue:
                new = near[queue.popleft()].keys() - piece
                piece |= new
                queue.extend(new)
            content = _source_side(piece, gain, near)
            for j in piece:
                label[j] = j in content
    return label


def _source_side(nodes: set[int], gain: list[float], near: list[dict[int, float]]) -> set[int]:
    """Nodes on the source's side of a minimum cut, by flow along shortest paths
    from nodes with a positive gain to nodes with a negative one."""
    spare = {i: dict(near[i]) for i in nodes}
    left = {i: gain[i] for i in nodes}
    tiny = 1e-9
    while True:
        came = {i: i for i in sorted(nodes) if left[i] > tiny}
        queue, end = deque(came), None
        while queue and end is None:
            i = queue.popleft()
            for j, room in spare[i].items():
                if room > tiny and j not in came:
                    came[j] = i
                    queue.append(j)
                    if left[j] < -tiny:
                        end = j
                        break
        if end is None:
            return set(came)
        path = [end]
        while came[path[-1]] != path[-1]:
            path.append(came[path[-1]])
        steps = [(a, b) for b, a in zip(path, path[1:])]
        amount = min(left[path[-1]], -left[end], *(spare[a][b] for a, b in steps))
        left[path[-1]] -= amount
        left[end] += amount
        for a, b in steps:
            spare[a][b] -= amount
            spare[b][a] += amount


def _features(text: str, linked: int) -> tuple[float, float, float, float]:
    return 1.0, min(20, text.count(" ")) / 20, min(1.0, linked / len(text)), float(text[-1] in ".!?:;\u2026\u3002")


def main_text(page: str, weights: tuple[float, ...] = UNTAUGHT) -> str:
    """The blocks of ``page`` that are content, in order, joined by one space.

    If the taught weights leave nothing, as of a page with one short line, the
    untaught ones decide.
    """
    blocks = _Blocks()
    found = blocks.found(page)
    parent, depth = blocks.parent, blocks.depth
    gain, edges, last = [], {}, {}
    for i, (text, linked, evidence, k) in enumerate(found):
        own = sum(w * x for w, x in zip(weights, _features(text, linked)))
        gain.append(evidence + max(-MOST_FOR_TEXT, min(MOST_FOR_TEXT, own)))
        if i:
            edges[i - 1, i] = NEIGHBOUR
        # The block before this one in the same container, or in the one around it.
        containers = parent[k], parent[parent[k]]
        for container in containers:
            if container in last:
                j = last[container]
                edges[j, i] = edges.get((j, i), 0.0) + SAME_PATH * depth[container] / max(depth[k], depth[found[j][3]], 1)
                break
        for container in containers:
            last[container] = i
    text = " ".join(b[0] for b, content in zip(found, minimum_cut(gain, edges)) if content)
    return text if text or weights == UNTAUGHT else main_text(page)


def learn_weights(pages: DataFrame, html: str = "html") -> tuple[float, ...]:
    """Weights of a text's features, from blocks that their markup puts into articles or furniture.

    About ``TRAINING_PAGES`` pages are parsed, chosen by a hash of their html.  Their
    blocks are counted by features, so what reaches the driver is a small table of
    fixed size.  Both kinds of block weigh the same in total; if one is missing, the
    untaught weights stay.
    """
    def count(batches):
        for batch in batches:
            seen = [(evidence >= IN_ARTICLE, round(20 * words), round(4 * links), int(end))
                    for page in batch[html] for text, linked, evidence, _ in _Blocks().found(page)
                    if evidence >= IN_ARTICLE or evidence <= IN_BOILERPLATE
                    for _, words, links, end in [_features(text, linked)]]
            yield pd.DataFrame(seen, columns=["content", "words", "links", "end"]).value_counts().rename("n").reset_index()
    share = max(1, pages.count() // TRAINING_PAGES)
    chosen = pages.select(html).filter((F.length(html) > 0) & (F.pmod(F.xxhash64(html), F.lit(share)) == 0))
    cells = (chosen.mapInPandas(count, "content boolean, words int, links int, end int, n long")
             .groupBy("content", "words", "links", "end").agg(F.sum("n").alias("n"))
             .orderBy("content", "words", "links", "end").toPandas())
    if cells["content"].nunique() < 2:
        return UNTAUGHT
    x = np.column_stack([np.ones(len(cells)), cells["words"] / 20, cells["links"] / 4, cells["end"]])
    y = cells["content"].to_numpy(float)
    weight = (cells["n"] / cells.groupby("content")["n"].transform("sum") / 2).to_numpy()
    start = w = np.array(UNTAUGHT)
    for _ in range(50):  # Newton's method on the logistic loss
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (weight * (p - y)) + HOLD * (w - start)
        w = w - np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + HOLD * np.eye(len(w)), slope)
    return tuple(w.tolist())


def extract_text(pages: DataFrame, html: str = "html", weights: tuple[float, ...] | None = None) -> DataFrame:
    """Add ``text`` and ``n_chars``, its code points, to every page.

    White space inside a block becomes one space and character references are
    decoded.  A null or empty page gives an empty text.  Existing columns of these
    names are replaced; an empty table gives an empty result.  Without ``weights``
    they are learned from ``pages`` first.
    """
    taught = learn_weights(pages, html) if weights is None else weights

    @F.pandas_udf("string")
    def text_of(values: pd.Series) -> pd.Series:
        return values.map(lambda page: main_text(page, taught) if page else "")
    return pages.withColumn("text", text_of(F.col(html))).withColumn("n_chars", F.length("text").cast("long"))


def page_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")
