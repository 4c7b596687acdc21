"""Documents whose sets of word n-grams are nearly equal.

Two documents link when the Jaccard similarity of their sets reaches a threshold,
and linked documents form a group.  No pair is missed:

1. Each set is ordered with corpus-wide common n-grams last.  Similar sets share
   one of their first n-grams, so those become the join keys.
2. Sets that meet under a key are compared tile by tile, ordered by size: only
   sizes within the threshold can be similar.  Each set has a bitmap in which
   every n-gram flips one bit; the number of bits in which two bitmaps differ is
   at most the number of n-grams in which the sets differ, which rules out most
   pairs.  What is left joins documents into loose groups.
3. Loose groups are compared again, tile by tile, by intersecting sorted arrays.

Inside a tile a set that has been reached is compared with unreached ones only:
one path between two documents is enough to put them into a group, so a group of
copies costs about as many comparisons as it has members.  No task holds an
unbounded group: a group larger than a tile is compared tile by tile, with a few of
its members in every tile to join what is similar across tiles.  Only members that
are still apart then meet in pairs of tiles, so a large group of near copies is dealt
about twice, not once for every tile.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.common import blocks, hash_words, mix, read_table, stored, words
from meridian.llm.components import connected_components
from meridian.session import scratch_dir

#: Members of a group that a task holds from one side of a pair of tiles.
TILE = 4_000
#: Bytes of text that a task holds from one side of a pair of tiles, or one text if that is longer.
TILE_BYTES = 32_000_000
#: Of a group larger than a tile, this part of a tile is dealt to all its tiles.
IN_ALL_TILES = 1 / 8
#: How many n-grams count as common at most.  Their order affects speed, not results.
MAX_COMMON = 200_000
#: Stands for a null doc_id inside the operator.
NO_ID = -(1 << 63)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's word n-grams, A-Z lower-cased.
    A text with fewer words has its whole sequence as one; one without words, none."""
    offsets, codes, distinct = words(texts)
    h = hash_words(distinct)[codes]
    grams = np.zeros(max(len(h) - n + 1, 0), np.uint64)
    for k in range(n):
        grams = grams * _BASE + h[k:k + len(grams)]
    grams = mix(grams)
    out = []
    for a, b in zip(offsets[:-1], offsets[1:]):
        if b - a >= n:
            out.append(np.unique(grams[a:b - n + 1]))
        elif b > a:
            whole = np.uint64(b - a)
            for x in h[a:b]:
                whole = np.uint64((int(whole) * int(_BASE) + int(x)) % (1 << 64))
            out.append(mix(np.array([whole])))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def _set_key(grams: np.ndarray) -> np.int64:
    """Equal for equal sets; 0 for the empty set only by chance."""
    return (mix(grams).sum(dtype=np.uint64) ^ np.uint64(len(grams))).view(np.int64)


def _bitmap(grams: np.ndarray) -> np.ndarray:
    """Parity of the n-grams in each of 64 to 32,768 places, about one for each n-gram."""
    bits = 1 << int(np.clip(np.ceil(np.log2(max(len(grams), 1))), 6, 15))
    odd = np.bincount((grams % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def _fold(bitmaps: np.ndarray) -> np.ndarray:
    """The same bitmaps with half as many places."""
    half = bitmaps.shape[1] // 2
    return bitmaps[:, :half] ^ bitmaps[:, half:]


class Tile:
    """Sets with bitmaps, ordered by size, that can be searched for similar ones."""

    def __init__(self, sizes: np.ndarray, bitmaps: list[np.ndarray], threshold: float, sets: list[np.ndarray] | None = None):
        self.sizes, self.threshold, self.sets = sizes, threshold, sets
        self.bands = {}
        widths = np.array([len(b) for b in bitmaps])
        for width in np.unique(widths):
            members = np.flatnonzero(widths == width)
            whole = np.stack([bitmaps[i] for i in members])
            self.bands[int(width)] = (members, whole, _fold(whole) if width > 1 else None)
        self.bitmaps = bitmaps

    def similar(self, i: int, open_: np.ndarray) -> np.ndarray:
        """Members marked in ``open_`` that may be (with sets: are) similar to member i."""
        n, own, found = self.sizes[i], self.bitmaps[i], []
        for width, (members, whole, half) in self.bands.items():
            if not len(own) // 2 <= width <= len(own) * 2:
                continue  # sizes differ by more than half
            near = np.flatnonzero(open_[members] & (100 * np.minimum(self.sizes[members], n)
                                                   >= self.threshold * np.maximum(self.sizes[members], n)))
            if not len(near):
                continue
            theirs = half[near] if width > len(own) else whole[near]
            mine = _fold(own[None])[0] if width < len(own) else own
            apart = np.bitwise_count(theirs ^ mine).sum(axis=1, dtype=np.int64)
            total = self.sizes[members[near]] + n
            # 100 * shared >= threshold * union, where shared is at most (total - apart) / 2.
            fits = 100 * (total - apart) >= self.threshold * (total + apart)
            found.append(members[near[fits]])
        found = np.concatenate(found) if found else np.zeros(0, np.int64)
        if self.sets is None or not len(found):
            return found
        mine, lists = self.sets[i], [self.sets[k] for k in found]
        every = np.concatenate(lists)
        hit = mine[np.minimum(np.searchsorted(mine, every), len(mine) - 1)] == every
        shared = np.add.reduceat(hit, np.r_[0, np.cumsum([len(x) for x in lists])[:-1]])
        return found[100 * shared >= self.threshold * (self.sizes[found] + n - shared)]

    def forest(self) -> list[tuple[int, int]]:
        """Links that join all members connected by similarity."""
        open_, links = np.ones(len(self.sizes), bool), []
        for root in range(len(self.sizes)):
            if not open_[root]:
                continue
            open_[root] = False
            reached = [root]
            while reached and open_.any():
                i = reached.pop()
                new = self.similar(i, open_)
                open_[new] = False
                links += [(i, int(k)) for k in new]
                reached += new.tolist()
        return links


def _parts(members: F.Column, size: F.Column) -> F.Column:
    """Tiles for so many members with so many bytes; more tiles than members would only repeat work."""
    return F.least(F.greatest(F.ceil(members / TILE), F.ceil(size / TILE_BYTES)), members).cast("int")


def _group_parts(members: DataFrame) -> DataFrame:
    """(group, parts) for every group with more than one of the ``members`` (group, set_key, bytes)."""
    return members.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("size")).filter("n > 1").select(
        "group", _parts(F.col("n"), F.col("size")).alias("parts"))


def _tiles(members: DataFrame, parts: DataFrame) -> DataFrame:
    """(tile, set_key): every member in one tile of its group, a few in all of them."""
    own = F.pmod(F.hash("set_key"), "parts")
    in_all = F.pmod(F.hash("set_key", F.lit(1)), F.ceil(F.col("parts") / IN_ALL_TILES)) == 0
    return members.join(parts, "group").select(
        "group", "set_key", F.explode(F.when((F.col("parts") > 1) & in_all, F.sequence(F.lit(0), F.col("parts") - 1))
                                      .otherwise(F.array(own))).alias("part")).select(
        F.xxhash64("group", "part").alias("tile"), "set_key")


def _tile_pairs(members: DataFrame, joined: DataFrame) -> DataFrame:
    """(tile, set_key) in which all members of a group meet that are not yet ``joined`` (node, component).

    A component larger than a tile has tiles of its own, which never meet each other;
    all smaller ones share the group's mixed tiles.
    """
    placed = members.join(joined.toDF("set_key", "joined"), "set_key", "left").withColumn("joined", F.coalesce("joined", "set_key"))
    pieces = placed.groupBy("group", "joined").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("size"))
    runs = pieces.groupBy("group", F.when(_parts(F.col("n"), F.col("size")) > 1, F.col("joined")).alias("piece")).agg(
        _parts(F.sum("n"), F.sum("size")).alias("parts")).groupBy("group").agg(
        F.collect_list(F.struct("piece", "parts")).alias("runs")).filter("size(runs) > 1 OR runs[0].piece IS NULL")
    own = F.when(F.exists("runs", lambda x: x.piece == F.col("joined")), F.col("joined"))
    dealt = placed.join(runs, "group").withColumn("own", own).withColumn(
        "part", F.pmod(F.hash("set_key"), F.filter("runs", lambda x: x.piece.eqNullSafe(F.col("own")))[0].parts))
    met = dealt.select("group", "set_key", F.xxhash64("own", "part").alias("here"), F.explode(
        F.filter("runs", lambda x: F.col("own").isNull() | ~x.piece.eqNullSafe(F.col("own")))).alias("run")).select(
        "group", "set_key", "here", "run", F.explode(F.sequence(F.lit(0), F.col("run.parts") - 1)).alias("other")).withColumn(
        "there", F.xxhash64("run.piece", "other"))
    return met.select(F.xxhash64("group", F.least("here", "there"), F.greatest("here", "there")).alias("tile"), "set_key")


def _joined(members: DataFrame, compare: Callable[[DataFrame], DataFrame], folder: str) -> DataFrame:
    """(node, component) of the ``members`` (group, set_key, bytes) that links within groups connect.

    ``compare`` finds the links (a, b) inside tiles (tile, set_key).
    """
    parts = stored(_group_parts(members), f"{folder}/parts")
    joined = connected_components(compare(_tiles(members, parts)), f"{folder}/tiles")
    large = parts.filter("parts > 1").select("group")
    if large.isEmpty():
        return joined
    joined = stored(joined, f"{folder}/joined")
    links = compare(_tile_pairs(members.join(large, "group"), joined))
    return connected_components(joined.toDF("a", "b").unionByName(links), f"{folder}/pairs")


def _by_tile(batches):
    """Rows of each tile from batches sorted by tile, as lists of columns."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        tile = table["tile"].to_numpy()
        cuts = np.flatnonzero(tile[1:] != tile[:-1]) + 1
        starts = np.r_[0, cuts]
        for a, b in zip(starts[:-1], starts[1:]):
            yield table.slice(a, b - a)
        rest = table.slice(starts[-1])
    if rest is not None:
        yield rest


def _tile_sets(tile: pa.Table, n: int) -> list[np.ndarray]:
    """N-gram sets of a tile's texts, built block by block."""
    return [grams for part in blocks(tile.select(["text"]).to_batches()) for grams in ngram_sets(part.column(0), n)]


def _links(tile: pa.Table, forest: list[tuple[int, int]]) -> pa.RecordBatch:
    keys = tile["set_key"].to_numpy()
    ends = np.array(forest, dtype=np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(keys[ends[:, 0]]), pa.array(keys[ends[:, 1]])], ["a", "b"])


def common_ngrams(docs: DataFrame, n: int) -> np.ndarray:
    """N-grams that are frequent somewhere in the corpus, from all documents.

    Every task reports those that it meets in three or more texts.
    """
    def count(batches):
        for part in blocks(batches):
            sets = ngram_sets(part.column(0), n)
            grams, times = np.unique(np.concatenate(sets), return_counts=True)
            often = times >= 3
            yield pa.RecordBatch.from_arrays([pa.array(grams[often].view(np.int64)), pa.array(times[often])], ["gram", "times"])
    found = docs.select("text").mapInArrow(count, "gram long, times long").groupBy("gram").agg(F.sum("times").alias("times"))
    top = found.orderBy(F.desc("times"), "gram").limit(MAX_COMMON).toArrow()
    return np.sort(top["gram"].to_numpy().view(np.uint64)) if top.num_rows else np.zeros(1, np.uint64)


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Documents link when 100 * shared >= percent * union over their distinct word
    n-grams.  ``component_id`` is the smallest doc_id reachable by links.  A text
    without words, or null, has no n-grams and links with nothing.  Equal rows are
    equal sets and land in one group; a null doc_id never names a group that has
    another.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "near-dedup")
    docs = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       F.xxhash64(F.col(text)).alias("text_key"), F.col(text).alias("text"))
    common = spark.sparkContext.broadcast(common_ngrams(docs, n))

    def sign(batches):
        last = common.value
        for part in blocks(batches):
            keys, sizes, bitmaps, firsts = [], [], [], []
            for grams in ngram_sets(part.column(2), n):
                size = len(grams)
                often = last[np.minimum(np.searchsorted(last, grams), len(last) - 1)] == grams
                keys.append(_set_key(grams))
                sizes.append(size)
                bitmaps.append(_bitmap(grams).tobytes())
                shared_one = size - -(-percent * size // 100) + 1 if size else 0
                firsts.append(np.r_[grams[~often], grams[often]][:shared_one].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pc.binary_length(part.column(2)).cast(pa.int64()),
                 pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(bitmaps, pa.binary()), pa.array(firsts, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "bytes", "set_key", "n", "bitmap", "firsts"])
    signed = stored(docs.mapInArrow(
        sign, "doc_id long, text_key long, bytes long, set_key long, n long, bitmap binary, firsts array<long>"), f"{folder}/signed")
    # Equal sets have equal bitmaps and first n-grams; one document stands for all of them.
    sets = stored(signed.filter("n > 0").groupBy("set_key").agg(
        F.min(F.struct(F.col("doc_id") == NO_ID, "doc_id", "text_key", "bytes")).alias("one"), F.first("n").alias("n"),
        F.first("bitmap").alias("bitmap"), F.first("firsts").alias("firsts"))
        .select("set_key", "one.doc_id", "one.text_key", "one.bytes", "n", "bitmap", "firsts"), f"{folder}/sets")

    def loose(batches):
        for tile in _by_tile(batches):
            bitmaps = [np.frombuffer(b, np.uint64) for b in tile["bitmap"].to_pylist()]
            yield _links(tile, Tile(tile["n"].to_numpy(), bitmaps, percent).forest())
    candidates = _joined(
        sets.select(F.explode("firsts").alias("group"), "set_key", F.lit(0).alias("bytes")),
        lambda dealt: dealt.join(sets.select("set_key", "n", "bitmap"), "set_key").repartition("tile")
        .sortWithinPartitions("tile", "n").mapInArrow(loose, "a long, b long"), f"{folder}/loose")

    def exact(batches):
        for tile in _by_tile(batches):
            grams = _tile_sets(tile, n)
            yield _links(tile, Tile(np.array([len(x) for x in grams]), [_bitmap(x) for x in grams], percent, grams).forest())
    groups = _joined(
        candidates.toDF("set_key", "group").join(sets.select("set_key", "bytes"), "set_key"),
        lambda dealt: dealt.join(sets.select("set_key", "doc_id", "text_key", "n"), "set_key").join(docs, ["doc_id", "text_key"])
        .select("tile", "n", "set_key", "text").repartition("tile").sortWithinPartitions("tile", "n")
        .mapInArrow(exact, "a long, b long"), f"{folder}/exact")

    placed = sets.select("set_key", "doc_id").join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key"))
    names = placed.groupBy(F.col("component").alias("_c")).agg(
        F.min(F.when(F.col("doc_id") != NO_ID, F.col("doc_id"))).alias("component_id"))
    named = placed.join(names, F.col("component") == F.col("_c")).select(F.col("set_key").alias("_set"), "component_id")
    real_id = F.when(F.col("doc_id") != NO_ID, F.col("doc_id"))
    return signed.select("doc_id", "set_key", "n").join(named, (F.col("set_key") == F.col("_set")) & (F.col("n") > 0), "left").select(
        real_id.alias("doc_id"), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(real_id).alias("component_id"))


def without_similar(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest doc_id.

    Different texts stay even if they share a doc_id or have none.  Rows that repeat
    both the doc_id and the text are one document.
    """
    tagged = docs.withColumn("_tag", F.xxhash64("doc_id", "text"))
    groups = similar_documents(tagged, n, percent, doc_id="_tag").select(F.col("doc_id").alias("_tag"), "component_id")
    stay = stored(groups.join(tagged.select("_tag", "doc_id").distinct(), "_tag").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_tag")).alias("first"), F.count(F.lit(1)).alias("rows"),
        F.count_distinct("_tag").alias("tags")).select("first._tag", (F.col("rows") > F.col("tags")).alias("repeated")),
        f"{scratch_dir(docs.sparkSession, 'near-dedup')}/stay")
    kept = tagged.join(stay.select("_tag"), "_tag", "left_semi")
    if not stay.filter("repeated").isEmpty():
        kept = kept.dropDuplicates(["_tag"])
    return kept.select(*[F.col(f"`{c}`") for c in docs.columns])


def similar_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose distinct 4-word shingles overlap by at least 85%."""
    return similar_documents(read_table(spark, tables_dir, "documents"), n=4, percent=85)
