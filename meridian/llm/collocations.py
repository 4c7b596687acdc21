"""Phrases whose words belong together, mined with weighted acyclic automata.

A transducer maps n-grams to their counts: every arc reads a word and carries the count
of the n-gram that ends with it.  Each shard of the corpus builds one from its sorted
n-grams, longest first, so that equal endings share a state.  It is cut by ranges of
hashed prefixes (an n-gram's first two words), and one task per range unites the cuts of
all shards and sums their weights.  Frequent phrases are then cut in two at every place,
and the parts are looked up by composing them with the transducers of their ranges.

The first word of every n-gram carries the language: ``en<tab>word``.  The empty word
holds the number of all words of a language.
"""

from __future__ import annotations

import itertools
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from meridian.llm.common import blocks, hash_words, mix, read_table, stored, words
from meridian.session import scratch_dir, shuffle_partitions

MAX_WORDS = 3
#: Text that becomes one shard.
SHARD_BYTES = 12_000_000
#: A frequent part is looked up by this many tasks at once.
SALTS = 16
#: Pieces end at these characters; words are what white space leaves of a piece.
PIECE_END = r"[.,;:!?\n-\r]"

_ARRAYS = ("sizes", "label", "weight", "target")
_TRANSDUCER = "range int, names array<string>, " + ", ".join(f"{a} binary" for a in _ARRAYS)


def squeezed(numbers: np.ndarray) -> bytes:
    """Compressed numbers.  Most are small, so their first, second, ... bytes go together."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def unsqueezed(data) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").reshape(-1)


def grouped(parent: np.ndarray, label: np.ndarray, labels: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (parent, label) in order, and the place of every row among them."""
    keys, places = np.unique(parent.astype(np.int64) * labels + label, return_inverse=True)
    return keys // labels, keys % labels, places


class Transducer:
    """Arcs from each state, in order of their labels; the last state is the start.

    ``levels[k]`` are the n-grams of k + 1 words: (parent, label, weight), where the
    parent is the place of the n-gram without its last word in the level before.
    """

    def __init__(self, names: pa.Array, first, label, weight, target):
        self.names, self.first, self.label, self.weight, self.target = names, first, label, weight, target

    @classmethod
    def build(cls, names: pa.Array, levels: list[tuple]) -> Transducer:
        arcs, sizes, states = [], [], 0
        targets = np.full(len(levels[-1][0]), -1)
        for depth in range(len(levels) - 1, -1, -1):
            parent, label, weight = levels[depth]
            starts = np.flatnonzero(np.r_[True, parent[1:] != parent[:-1]][:len(parent)])
            size = np.diff(np.r_[starts, len(parent)])
            alone = starts[size == 1]
            # States with one and the same arc are one state.
            _, _, same = grouped(label[alone], targets[alone] + 1, states + 1)
            _, chosen, shared = np.unique(same * (weight.max(initial=0) + 1) + weight[alone],
                                          return_index=True, return_inverse=True)
            rows = np.r_[np.flatnonzero(np.repeat(size > 1, size)), alone[chosen]]
            arcs.append((label[rows], weight[rows], targets[rows]))
            sizes += [size[size > 1], np.ones(len(chosen), np.int64)]
            above = np.full(len(levels[depth - 1][0]) if depth else 1, -1)
            many = int((size > 1).sum())
            above[parent[starts[size > 1]]] = states + np.arange(many)
            above[parent[alone]] = states + many + shared
            states, targets = states + many + len(chosen), above
        label, weight, target = (np.concatenate(x) for x in zip(*arcs))
        return cls(names, np.r_[0, np.cumsum(np.concatenate(sizes))].astype(np.int64), label, weight, target)

    def levels(self) -> list[tuple]:
        parent, arcs, found = np.zeros(1, np.int64), self._arcs(np.array([len(self.first) - 2])), []
        while len(arcs[1]):
            parent = arcs[0]
            found.append((parent, self.label[arcs[1]], self.weight[arcs[1]]))
            arcs = self._arcs(self.target[arcs[1]])
        return found

    def _arcs(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All arcs of the states, and for each the place of its state."""
        size = np.where(states >= 0, self.first[states + 1] - self.first[states], 0)
        before = np.cumsum(size) - size
        return np.repeat(np.arange(len(states)), size), np.repeat(self.first[states] - before, size) + np.arange(size.sum())

    def compose(self, paths: list[pa.Array]) -> np.ndarray:
        """The weights of phrases given as one array for their first words, one for their
        second and so on, null after their end; 0 where no such n-gram was counted."""
        owner = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        arcs = owner * (len(self.names) + 1) + self.label
        order = np.argsort(arcs)
        state, weight = np.full(len(paths[0]), len(self.first) - 2), np.zeros(len(paths[0]), np.int64)
        for step in paths:
            reads = step.is_valid().to_numpy(zero_copy_only=False)
            label = pc.fill_null(pc.index_in(step, self.names), len(self.names)).to_numpy()
            at = order[np.minimum(np.searchsorted(arcs, state * (len(self.names) + 1) + label, sorter=order), len(arcs) - 1)]
            known = reads & (state >= 0) & (owner[at] == state) & (self.label[at] == label)
            weight = np.where(reads, np.where(known, self.weight[at], 0), weight)
            state = np.where(reads, np.where(known, self.target[at], -1), state)
        return weight

    def row(self, number: int) -> pa.RecordBatch:
        """One row that holds the transducer and the words that it reads."""
        used, label = np.unique(self.label, return_inverse=True)
        arrays = [pa.array([squeezed(x)], pa.binary()) for x in (np.diff(self.first), label, self.weight, self.target)]
        names = pa.ListArray.from_arrays(pa.array([0, len(used)], pa.int32()), self.names.take(pa.array(used)).cast(pa.string()))
        return pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), names, *arrays], ["range", "names", *_ARRAYS])

    @classmethod
    def read(cls, row: dict) -> Transducer:
        sizes, *rest = [unsqueezed(row[a].as_buffer()) for a in _ARRAYS]
        return cls(row["names"].values, np.r_[0, np.cumsum(sizes)], *rest)


def unite(transducers: list[Transducer], least: int = 0) -> Transducer:
    """One transducer with the summed weights, of n-grams that reach ``least`` and of
    those that lead to one."""
    coded = pa.concat_arrays([t.names for t in transducers]).dictionary_encode()
    codes, names = coded.indices.to_numpy(), coded.dictionary
    start, found = 0, []
    for t in transducers:
        own = codes[start:start + len(t.names)]
        found.append([(parent, own[label], weight) for parent, label, weight in t.levels()])
        start += len(t.names)
    levels, places = [], [np.zeros(1, np.int64)] * len(transducers)
    for depth in range(max(map(len, found))):
        rows = [f[depth] if depth < len(f) else (np.zeros(0, np.int64),) * 3 for f in found]
        parent, label, place = grouped(np.concatenate([p[r[0]] for p, r in zip(places, rows)]),
                                       np.concatenate([r[1] for r in rows]), len(names))
        weight = np.bincount(place, np.concatenate([r[2] for r in rows]), len(parent)).astype(np.int64)
        places = np.split(place, np.cumsum([len(r[0]) for r in rows])[:-1])
        levels.append((parent, label, weight))
    return Transducer.build(names, pruned(levels, least))


def pruned(levels: list[tuple], least: int) -> list[tuple]:
    """The n-grams with at least that weight, and those that lead to one."""
    wanted, kept = np.zeros(0, np.int64), []
    for parent, label, weight in reversed(levels):
        stays = weight >= least
        stays[wanted] = True
        kept.append((parent[stays], label[stays], weight[stays], np.cumsum(stays) - 1))
        wanted = parent[stays]
    kept.reverse()
    return [(k[0] if not depth else kept[depth - 1][3][k[0]], k[1], k[2]) for depth, k in enumerate(kept) if len(k[0]) or not depth]


def prefix_range(first: pa.Array, second: pa.Array | None, ranges: int) -> np.ndarray:
    """The range of n-grams that begin with these two words; null if there is one only."""
    x = hash_words(first)
    if second is not None:
        there = second.is_valid().to_numpy(zero_copy_only=False)
        x = np.where(there, mix(x) + hash_words(pc.fill_null(second, "")), x)
    return ((mix(x) >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def shard_levels(texts: pa.Array, langs: pa.Array, depth: int) -> tuple[pa.Array, pa.Array, list[tuple]]:
    """(first words, words, levels) of texts: labels of the first level belong to the
    first words, those of the others to the words."""
    offsets, codes, names = words(pc.replace_substring_regex(texts, PIECE_END, " . "))
    merged = names.dictionary_encode()  # words that differed in case only
    codes, names = merged.indices.to_numpy()[codes].astype(np.int64), merged.dictionary.cast(pa.string())
    spoken = langs.dictionary_encode()
    doc = np.repeat(np.arange(len(texts)), np.diff(offsets))
    word = codes != pc.index(names, pa.scalar(".", names.type)).as_py()
    head = spoken.indices.to_numpy()[doc].astype(np.int64) * len(names) + codes
    heads, node, counts = np.unique(head[word], return_inverse=True, return_counts=True)
    first_words = pc.binary_join_element_wise(
        spoken.dictionary.cast(pa.string()).take(pa.array(heads // max(1, len(names)))),
        names.take(pa.array(heads % max(1, len(names)))), "\t")
    totals = np.bincount(heads // max(1, len(names)), counts, len(spoken.dictionary)).astype(np.int64)
    first_words = pa.concat_arrays([first_words, pc.binary_join_element_wise(spoken.dictionary.cast(pa.string()), "", "\t")])
    levels = [(np.zeros(len(first_words), np.int64), np.arange(len(first_words)), np.r_[counts, totals])]
    at = np.flatnonzero(word)
    for length in range(1, depth):
        follows = at + length < len(codes)
        follows[follows] = word[at[follows] + length] & (doc[at[follows] + length] == doc[at[follows]])
        at, node = at[follows], node[follows]
        parent, label, node = grouped(node, codes[at + length], max(1, len(names)))
        levels.append((parent, label, np.bincount(node, minlength=len(parent))))
    return first_words, names, levels


def cut(first_words: pa.Array, names: pa.Array, levels: list[tuple], ranges: int):
    """The transducer of a shard in parts: (range, transducer) for each prefix range."""
    second, third = levels[1], levels[2:]
    own = prefix_range(first_words, None, ranges)
    hashes = mix(hash_words(first_words))[second[0]] + hash_words(names)[second[1]]
    place = ((mix(hashes) >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
    order, heads = np.argsort(place, kind="stable"), np.argsort(own, kind="stable")
    ends = np.searchsorted(place[order], np.arange(ranges + 1))
    head_ends = np.searchsorted(own[heads], np.arange(ranges + 1))
    for r in range(ranges):
        pairs, mine = order[ends[r]:ends[r + 1]], heads[head_ends[r]:head_ends[r + 1]]
        if not len(pairs) and not len(mine):
            continue
        # First words that only lead on here have their own count elsewhere.
        used = np.union1d(second[0][pairs], mine)
        weight = np.where(own[used] == r, levels[0][2][used], 0)
        chosen = [(np.zeros(len(used), np.int64), np.arange(len(used)), weight),
                  (np.searchsorted(used, second[0][pairs]), second[1][pairs] + len(used), second[2][pairs])]
        for parent, label, count in third:
            begin, end = np.searchsorted(parent, pairs), np.searchsorted(parent, pairs, "right")
            size = end - begin
            rows = np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(size.sum())
            chosen.append((np.repeat(np.arange(len(pairs)), size), label[rows] + len(used), count[rows]))
            pairs = rows
        told, codes = np.unique(np.concatenate([c[1] for c in chosen[1:]]) - len(used), return_inverse=True)
        sizes = np.cumsum([len(c[1]) for c in chosen[1:]])[:-1]
        chosen[1:] = [(c[0], x + len(used), c[2]) for c, x in zip(chosen[1:], np.split(codes, sizes))]
        yield r, Transducer.build(pa.concat_arrays([first_words.take(pa.array(used)), names.take(pa.array(told))]), chosen)


def whole_pieces(text: str, size: int) -> list[str]:
    """A text in parts of about ``size`` characters that end where pieces end."""
    parts, start, end = [], 0, re.compile(PIECE_END)
    while len(text) - start > size and (found := end.search(text, start + size)):
        parts.append(text[start:found.end()])
        start = found.end()
    return parts + [text[start:]]


def shards(batches, size: int):
    """(texts, langs) of about ``size`` bytes; only longer texts are cut, where pieces end."""
    held, amount = [], 0
    for block in blocks(batches):
        texts, langs = pc.fill_null(block.column(0), ""), pc.fill_null(block.column(1), "und")
        rows = [(texts, langs)]
        if pc.sum(pc.binary_length(texts)).as_py() > size:
            rows = [(pa.array([part], pa.string()), langs.slice(k, 1))
                    for k, text in enumerate(texts) for part in whole_pieces(text.as_py(), size)]
        for row in rows:
            held.append(row)
            amount += pc.sum(pc.binary_length(row[0])).as_py() or 0
            if amount >= size:
                yield tuple(map(pa.concat_arrays, zip(*held)))
                held, amount = [], 0
    if held:
        yield tuple(map(pa.concat_arrays, zip(*held)))


def count_phrases(docs: DataFrame, least: int, ranges: int, lang: str = "lang", text: str = "text") -> DataFrame:
    """A row per prefix range: the transducer of all n-grams that occur ``least`` times."""
    size = SHARD_BYTES

    def count(batches):
        for texts, langs in shards(batches, size):
            for number, part in cut(*shard_levels(texts, langs, MAX_WORDS), ranges):
                yield part.row(number)

    def add_up(batches):
        for number, rows in itertools.groupby(rows_of(batches), lambda row: row["range"].as_py()):
            total = unite([Transducer.read(row) for row in rows], least)
            if len(total.label):
                yield total.row(number)

    return (docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).mapInArrow(count, _TRANSDUCER)
            .repartitionById(ranges, "range").sortWithinPartitions("range").mapInArrow(add_up, _TRANSDUCER))


def rows_of(batches):
    for batch in batches:
        for k in range(batch.num_rows):
            yield {c: batch.column(c)[k] for c in batch.schema.names}


def language_sizes(counted: DataFrame) -> DataFrame:
    """(lang, n): all words of each language."""
    def totals(batches):
        for row in rows_of(batches):
            t = Transducer.read(row)
            _, label, weight = t.levels()[0]
            names = t.names.take(pa.array(label))
            of_all = pc.and_(pc.ends_with(names, "\t"), pa.array(weight > 0))
            yield pa.RecordBatch.from_arrays([pc.utf8_slice_codeunits(names, 0, -1).filter(of_all),
                                              pa.array(weight).filter(of_all)], ["lang", "n"])
    return counted.mapInArrow(totals, "lang string, n long")


def asked_parts(counted: DataFrame, least: int, ranges: int) -> DataFrame:
    """Both parts of every frequent phrase at every cut, with the range that counts them.
    ``side`` is 0 for the left part and 1 for the right one."""
    def ask(batches):
        for row in rows_of(batches):
            t, paths = Transducer.read(row), []
            for depth, (parent, label, weight) in enumerate(t.levels()):
                paths = [p.take(pa.array(parent)) for p in paths] + [t.names.take(pa.array(label))]
                if not depth:
                    continue
                often = weight >= least
                told, n = [p.filter(pa.array(often)) for p in paths], int(often.sum())
                phrase = pc.binary_join_element_wise(*told, " ")
                spoken = pc.replace_substring_regex(told[0], r"[^\t]*$", "")  # words hold no tab
                for place in range(1, len(told)):
                    right = [pc.binary_join_element_wise(spoken, told[place], ""), *told[place + 1:]]
                    for side, part in enumerate((told[:place], right)):
                        second = part[1] if len(part) > 1 else None
                        columns = {
                            "range": pa.array(prefix_range(part[0], second, ranges), pa.int32()),
                            "salt": pa.array(hash_words(phrase) % np.uint64(SALTS), pa.int32()),
                            "phrase": phrase, "a": pa.array(weight[often]), "cut": pa.array(np.full(n, place), pa.int32()),
                            "side": pa.array(np.full(n, side), pa.int32()), "word_1": part[0],
                            "word_2": pa.nulls(n, pa.string()) if second is None else second}
                        yield pa.RecordBatch.from_pydict(columns)
    return counted.mapInArrow(ask, "range int, salt int, phrase string, a long, cut int, side int, word_1 string, word_2 string")


def part_counts(counted: DataFrame, asked: DataFrame) -> DataFrame:
    """(phrase, a, cut, side, f) with the count f of every part asked for.

    A range's transducer goes to ``SALTS`` tasks, so a part that very many phrases
    share is looked up by several; the questions stream past it."""
    copies = counted.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    both = copies.unionByName(asked, allowMissingColumns=True)

    def answer(batches):
        transducer = None
        for batch in batches:
            counts = np.r_[batch.column("names").is_valid().to_numpy(zero_copy_only=False), False]
            edges = sorted({0, *np.flatnonzero(counts).tolist(), batch.num_rows})
            for start, stop in zip(edges, edges[1:]):
                if counts[start]:
                    transducer = Transducer.read({c: batch.column(c)[start] for c in ("names", *_ARRAYS)})
                    start += 1
                rows = batch.slice(start, stop - start)
                if rows.num_rows:
                    told = {c: rows.column(c) for c in ("phrase", "a", "cut", "side")}
                    yield pa.RecordBatch.from_pydict(
                        told | {"f": pa.array(transducer.compose([rows.column("word_1"), rows.column("word_2")]))})

    return both.repartition("range", "salt").sortWithinPartitions("range", "salt", F.col("phrase").asc_nulls_first()).mapInArrow(
        answer, "phrase string, a long, cut int, side int, f long")


def cut_score(a: str, left: str, right: str) -> Column:
    """floor(1000000 a a / (left right)) of three columns, exact for counts of up to 15 digits."""
    a, left, right = (f"cast({c} as decimal(19, 0))" for c in (a, left, right))
    return F.expr(f"(cast(1000000 as decimal(7, 0)) * ({a} * {a})) div ({left} * {right})")


def best(rows: DataFrame, top: int, group: list[str]) -> DataFrame:
    order = W.partitionBy(*group).orderBy(F.desc("score"), F.desc("a"), "phrase")
    return rows.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)


def collocations(docs: DataFrame, least: int = 10, inside_percent: int = 50, top: int = 2000,
                 lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``top`` phrases of two or three words of each language, best first: lang, rank,
    phrase, a, l, r, n, score.

    Words are what spaces and tabs leave of the pieces between ``. , ; : ! ?`` and line
    ends, with A-Z lower-cased.  ``a`` is the phrase's count, at least ``least``; l and r
    are those of its parts at the cut with the lowest score, the first of several; n is
    the number of words of the language.  A phrase goes if a longer one that holds it has
    ``inside_percent`` of its count.  A null language counts as ``und``, a null text as
    empty; repeated rows count again; an empty table gives no rows.
    """
    spark = docs.sparkSession
    ranges = shuffle_partitions(spark)
    folder = scratch_dir(spark, "collocations")
    counted = stored(count_phrases(docs, least, ranges, lang, text), f"{folder}/counted")
    asked = stored(asked_parts(counted, least, ranges), f"{folder}/asked")
    count = lambda cut, side: F.max(F.when((F.col("cut") == cut) & (F.col("side") == side), F.col("f")))
    cuts = range(1, MAX_WORDS)
    parts = part_counts(counted, asked).groupBy("phrase", "a").agg(
        *[count(k, side).alias(f"{name}_{k}") for k in cuts for side, name in enumerate("lr")])
    scored = parts.withColumn("cut", F.array_min(F.filter(F.array(*[F.when(F.col(f"l_{k}").isNotNull(), F.struct(
        cut_score("a", f"l_{k}", f"r_{k}").alias("score"), F.lit(k).alias("after"), F.col(f"l_{k}").alias("l"),
        F.col(f"r_{k}").alias("r"))) for k in cuts]), F.isnotnull)))
    # Parts of two words are the phrases that lie inside longer ones.
    longer = asked.filter("word_2 IS NOT NULL").groupBy(F.concat_ws(" ", "word_1", "word_2").alias("phrase")).agg(
        F.max("a").alias("longer"))
    left = scored.join(longer, "phrase", "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a")))
    rows = left.select(
        F.regexp_extract("phrase", r"(?s)^(.*)\t", 1).alias("lang"), F.substring_index("phrase", "\t", -1).alias("phrase"),
        "a", "cut.l", "cut.r", "cut.score")
    # A language's best are among the best of its parts, so no task sorts all of its phrases.
    some = best(rows.withColumn("_part", F.pmod(F.xxhash64("phrase"), F.lit(64))), top, ["lang", "_part"]).drop("_part", "rank")
    return best(some, top, ["lang"]).join(language_sizes(counted), "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language."""
    return collocations(read_table(spark, tables_dir, "documents"))
