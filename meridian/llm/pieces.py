"""SentencePiece encoding and decoding as a search for paths.

A text is a lattice of vocabulary pieces, and its encoding is the path in which
every two neighbours go together: a step costs nothing if merging would leave the
two pieces apart and is ruled out (minus infinity) otherwise.  That makes
encoding a max-plus product of step matrices, which can be cut anywhere.  A long
text is cut into chunks; each chunk is reduced to a transfer matrix from the
piece that reaches over its beginning to the piece that reaches over its end, the
matrices of neighbours are combined in rounds, and every chunk then traces its own
part of the path.

The result equals that of the model's own merge rules, for models of the merging
(BPE) kind that keep texts as they are apart from marking spaces.
"""

from __future__ import annotations

import functools
import heapq
import os
from array import array
from itertools import chain, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.common import blocks, read_table, stored
from meridian.session import scratch_dir

SPACE = "▁"
#: Longer texts are cut into chunks of this many characters.
CHUNK = 50_000
#: Characters on either side of a chunk that a piece over its boundary may hold.
MARGIN = 64
#: Neighbouring chunks whose matrices are combined at once.
FAN_IN = 16
#: Distinct words whose pieces a worker remembers.
REMEMBERED = 300_000
#: Pairs of pieces whose answers a worker keeps besides the table of recent ones.
REMEMBERED_PAIRS = 150_000
_NEVER = float("inf")


class Vocabulary:
    """Pieces of a model, which of them may stand side by side, and the search."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        processor = SentencePieceProcessor(model_proto=model)
        if processor.decode(processor.encode(" ﬁ  x ")) != " ﬁ  x ":
            raise ValueError("the model changes texts before it splits them")
        size = processor.get_piece_size()
        plain = [i for i in range(size) if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i)
                                                or processor.is_unused(i))]
        self.pieces = {processor.id_to_piece(i): i for i in plain}
        self.bytes = {int(processor.id_to_piece(i)[3:5], 16): i for i in range(size) if processor.is_byte(i)}
        self.unknown = processor.unk_id()
        self.score = {i: processor.get_score(i) for i in plain}
        self.names = {i: p for p, i in self.pieces.items()}
        self.decoded = [b""] * size
        for i, p in self.names.items():
            self.decoded[i] = p.replace(SPACE, " ").encode()
        for b, i in self.bytes.items():
            self.decoded[i] = bytes([b])
        self.longest = max(map(len, self.pieces))
        self._spines()
        self._flatten()
        self._apart: dict[int, bool] = {}
        self._pairs, self._answers = np.full(1 << 21, -1), np.zeros(1 << 21, bool)
        self._words: dict[str, int] = {}
        self._flat, self._start = array("i"), array("q", [0])

    def merge(self, text: str) -> tuple[list[int], list[tuple[int, int, int]]]:
        """Pieces by the merge rules, best score first and then leftmost, with the
        merges made: (left, right, whole)."""
        symbols: list[str | None] = list(text)
        after, before = list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        queue, made = [], []

        def offer(a: int, b: int) -> None:
            if 0 <= a and b < len(text):
                whole = self.pieces.get(symbols[a] + symbols[b])
                if whole is not None:
                    heapq.heappush(queue, (-self.score[whole], a, b, symbols[a], symbols[b]))
        for k in range(len(text) - 1):
            offer(k, k + 1)
        while queue:
            _, a, b, x, y = heapq.heappop(queue)
            if symbols[a] != x or symbols[b] != y or after[a] != b:
                continue
            symbols[a], symbols[b] = x + y, None
            made.append((self.pieces.get(x, -1), self.pieces.get(y, -1), self.pieces[x + y]))
            after[a] = after[b]
            if after[a] < len(text):
                before[after[a]] = a
            offer(before[a], a)
            offer(a, after[a])
        return [self.pieces.get(s, -1) for s in symbols if s is not None], made

    def _spines(self) -> None:
        """For each piece, the pieces at its left and right edge while it is merged,
        with the times at which they are made and used up."""
        self.left: dict[int, list[tuple[str, float, float]]] = {}
        self.right: dict[int, list[tuple[str, float, float]]] = {}
        self.tree: dict = {}
        shared: dict[tuple, tuple] = {}
        for text, i in self.pieces.items():
            found, made = self.merge(text)
            if found != [i] or SPACE * 2 in text:  # never made by merging, or part of a run of spaces
                continue
            parts = {whole: (a, b) for a, b, whole in made}
            for side, spine in ((0, self.left), (1, self.right)):
                chain, at, dies = [], i, _NEVER
                while True:
                    born = -self.score[at] if at in parts else -_NEVER
                    step = (self.names[at], born, dies)
                    chain.append(shared.setdefault(step, step))
                    if at not in parts:
                        break
                    at, dies = parts[at][side], born
                spine[i] = chain
            node = self.tree
            for letter in text:
                node = node.setdefault(letter, {})
            node[""] = i

    def _flatten(self) -> None:
        """The tree of pieces as arrays: sorted steps (node, letter), the node each
        leads to, and the piece that ends at a node."""
        steps, ends, queue = [], [-1], [(0, self.tree)]
        for number, node in queue:
            for letter, below in node.items():
                if letter:
                    steps.append((number << 21 | ord(letter), len(ends)))
                    queue.append((len(ends), below))
                    ends.append(below.get("", -1))
        self._step, self._next = (np.array(x, np.int64) for x in zip(*sorted(steps)))
        self._ends, self._letters = np.array(ends, np.int64), {x for x in self.tree if x}

    def apart(self, a: int, b: int) -> bool:
        """True if merging leaves piece b as the neighbour of piece a."""
        key = a << 20 | b
        known = self._apart.get(key)
        if known is None:
            known = True
            for x, born_x, dies_x in self.right[a]:
                for y, born_y, dies_y in self.left[b]:
                    whole = self.pieces.get(x + y)
                    if whole is not None and x + y != SPACE * 2:  # runs of spaces are merged afterwards
                        time = max(-self.score[whole], born_x, born_y)
                        if time < dies_x and time <= dies_y:  # of equal merges the left one comes first
                            known = False
            if len(self._apart) >= REMEMBERED_PAIRS:
                self._apart.clear()
            self._apart[key] = known
        return known

    def _steps(self, text: str, i: int, last: int):
        """(end, piece) of the pieces that may follow ``last`` at position i; -1 stands
        for a character without a piece, which goes with everything."""
        node, any_ = self.tree, False
        for j in range(i, len(text)):
            node = node.get(text[j])
            if node is None:
                break
            piece = node.get("")
            if piece is not None:
                any_ = True
                if last < 0 or self.apart(last, piece):
                    yield j + 1, piece
        if not any_:
            yield i + 1, -1

    def paths(self, text: str, start: int, last: int, end: int) -> tuple[dict, list[tuple[int, int]]]:
        """Follow all paths from ``start`` after piece ``last`` until they reach ``end``.

        Returns how each node (position, piece) was reached and the nodes at or over
        the end.
        """
        came, over = {(start, last): None}, []
        waiting: dict[int, list[int]] = {start: [last]}
        for i in range(start, end):
            for piece in waiting.pop(i, ()):
                for j, following in self._steps(text, i, piece):
                    node = (j, following)
                    if node not in came:
                        came[node] = (i, piece)
                        if j >= end:
                            over.append(node)
                        else:
                            waiting.setdefault(j, []).append(following)
        return came, over or ([(start, last)] if start >= end else [])

    def trace(self, text: str, came: dict, node: tuple[int, int]) -> list[int]:
        """Piece numbers of the path that leads to ``node``."""
        back = []
        while came[node] is not None:
            before = came[node]
            if node[1] >= 0:
                back.append(node[1])
            else:
                back += self._raw(text[before[0]:node[0]])
            node = before
        return back[::-1]

    def word(self, text: str) -> list[int]:
        """Pieces of one word with the spaces before it."""
        spaces = len(text) - len(text.lstrip(SPACE))
        if spaces > 1:
            found = self.word(text[spaces - 1:])
            alone = found[:1] == [self.pieces[SPACE]]
            return self.merge(SPACE * (spaces - (not alone)))[0] + found[alone:]
        came, over = self.paths(text, 0, -1, len(text))
        return self.trace(text, came, next(x for x in over if x[0] == len(text))) if text else []

    def _apart_many(self, keys: np.ndarray) -> np.ndarray:
        """``apart`` of many pairs; recent answers are kept in a table."""
        at = (keys * 0x9E3779B1 >> 7) & (len(self._pairs) - 1)
        missing = np.unique(keys[self._pairs[at] != keys])
        if len(missing):
            found = np.array([self.apart(k >> 20, k & 0xFFFFF) for k in missing.tolist()])
            slot = (missing * 0x9E3779B1 >> 7) & (len(self._pairs) - 1)
            answers = self._answers[at]
            new = self._pairs[at] != keys
            answers[new] = found[np.searchsorted(missing, keys[new])]
            self._pairs[slot], self._answers[slot] = missing, found
            return answers
        return self._answers[at]

    def words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of many words at once and how many each has.

        From the beginning of a word one path leads to every position, so the last
        piece of each position is all that is kept.  Position by position, all words
        take their next steps together.
        """
        sizes = np.array([len(t) for t in texts], np.int64)
        letters = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        begin = np.cumsum(sizes) - sizes
        first = begin + np.arange(len(texts))  # a word has one position more than letters
        last, came = np.full(len(letters) + len(texts), -1), np.zeros(len(letters) + len(texts), np.int64)
        for i in range(sizes.max(initial=0)):
            word = np.flatnonzero(sizes > i)
            node = np.zeros(len(word), np.int64)
            for j in range(i, i + self.longest):
                open_ = sizes[word] > j
                word, node = word[open_], node[open_]
                step = node << 21 | letters[begin[word] + j]
                at = np.minimum(np.searchsorted(self._step, step), len(self._step) - 1)
                open_ = self._step[at] == step
                word, node = word[open_], self._next[at[open_]]
                if not len(word):
                    break
                piece = self._ends[node]
                here = np.flatnonzero(piece >= 0)
                before = last[first[word[here]] + i]
                good = before < 0
                good[~good] = self._apart_many(before[~good] << 20 | piece[here[~good]])
                here = here[good]
                to = first[word[here]] + j + 1
                last[to], came[to] = piece[here], i
        taken = np.full(len(last), -1)
        word, at = np.arange(len(texts)), sizes.copy()
        while len(word):
            piece, start = last[first[word] + at], came[first[word] + at]
            taken[first[word] + start] = piece
            word, at = word[start > 0], start[start > 0]
        found = taken >= 0
        return taken[found].astype(np.int32), np.add.reduceat(found, first) if len(texts) else sizes

    def between(self, text: str, begin: int, last: int, end: int, final: int) -> list[int]:
        """Pieces of the path from ``begin``, after piece ``last``, to ``end``, where
        piece ``final`` ends; before a new word any piece may."""
        came, over = self.paths(text, begin, last, end)
        if word_begins(text, end):
            final = next(piece for at, piece in over if at == end)
        space, out = self.pieces.get(SPACE), []
        for piece, same in groupby(self.trace(text, came, (end, final))):
            same = list(same)
            out += self.merge(SPACE * len(same))[0] if piece == space and len(same) > 1 else same
        return out

    def _raw(self, text: str) -> list[int]:
        """Pieces of a character that the vocabulary lacks, last one first."""
        return [self.bytes[b] for b in reversed(text.encode())] if self.bytes else [self.unknown]

    def _learn(self, words: list[str]) -> None:
        """Remember the pieces of new words."""
        simple = [w for w in words if w and len(w) <= 64 and w[1:2] != SPACE and self._letters.issuperset(w)]
        ids, counts = self.words(simple)
        self._words.update(zip(simple, range(len(self._start) - 1, len(self._start) - 1 + len(simple))))
        self._start.extend((np.cumsum(counts) + len(self._flat)).tolist())
        self._flat.extend(ids.tolist())
        for word in words:
            if word not in self._words:
                self._words[word] = len(self._start) - 1
                self._flat.extend(self.word(word))
                self._start.append(len(self._flat))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Offsets and piece numbers of all texts, a word at a time."""
        if len(self._words) > REMEMBERED:
            self._words.clear()
            self._flat, self._start = array("i"), array("q", [0])
        parts = [split_words(text) for text in texts]
        counts = [len(x) for x in parts]
        every = list(chain.from_iterable(parts))
        new = set(every).difference(self._words)
        if new:
            self._learn(sorted(new))
        numbers = np.fromiter(map(self._words.__getitem__, every), np.int64, len(every))
        at, start, flat = numbers, np.asarray(self._start), np.asarray(self._flat)
        sizes = start[at + 1] - start[at]
        ends = np.cumsum(sizes)
        ids = flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start[at] - (ends - sizes), sizes)]
        return np.r_[0, np.r_[0, ends][np.cumsum(counts, dtype=np.int64)]].astype(np.int64), ids

    def decode(self, ids: list[int]) -> str:
        """Text of piece numbers; the space that encoding puts in front is taken off."""
        return b"".join(map(self.decoded.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


@functools.lru_cache(maxsize=1)
def loaded(model: bytes) -> Vocabulary:
    """The vocabulary, prepared once in each Python process."""
    return Vocabulary(model)


def split_words(text: str) -> list[str]:
    """Parts of a text that no piece reaches across: words with the spaces before
    them, and line ends."""
    if not text:
        return []
    if text[0] == " " or "  " in text or SPACE in text:
        marked = SPACE + text.replace(" ", SPACE)
        cut = [k for k in range(1, len(marked)) if marked[k] == SPACE and marked[k - 1] != SPACE]
        return [marked[a:b] for a, b in zip([0, *cut], [*cut, len(marked)])]
    return (SPACE + text.replace(" ", " " + SPACE)).replace("\n", " \n ").split(" ")


def word_begins(text: str, at: int) -> bool:
    """Whether a word begins at a position within a text: no piece reaches over it, and
    what comes after does not depend on what came before."""
    return 0 < at < len(text) and text[at] == SPACE != text[at - 1]


def _states(vocabulary: Vocabulary, text: str, at: int) -> list[tuple[int, int]]:
    """(end, piece) of everything that may reach over position ``at`` of a text."""
    if at <= 0:
        return [(0, -1)]
    if word_begins(text, at):
        return [(at, -1)]
    found = {(at, -1)}
    for i in range(max(0, at - vocabulary.longest), at):
        found |= {(j, piece) for j, piece in vocabulary._steps(text, i, -1) if j >= at}
    return sorted(found)


def transfer(vocabulary: Vocabulary, text: str, start: int, end: int) -> dict[tuple[int, int], list[tuple[int, int]]]:
    """The transfer matrix of the chunk [start, end) of ``text``: from each state over
    its beginning, the states over its end that a path leads to.  A state is how far
    the piece reaches over the boundary, and the piece."""
    over = {(i - start, piece): vocabulary.paths(text, i, piece, end)[1] for i, piece in _states(vocabulary, text, start)}
    if word_begins(text, end):
        return {a: [(0, -1)] if reached else [] for a, reached in over.items()}
    return {a: [(j - end, following) for j, following in reached] for a, reached in over.items()}


def combine(first: dict, second: dict) -> dict:
    """The transfer matrix of two neighbouring chunks together."""
    return {a: sorted({c for b in over for c in second.get(b, ())}) for a, over in first.items()}


_CHUNKS = "row long, chunk long, text string, start long, size long"


def _cut(chunk: int):
    """Chunks of long texts with as much text around them as a piece can reach."""
    def cut(batches):
        for batch in batches:
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                marked = SPACE + text.replace(" ", SPACE)
                cuts = [0]
                while cuts[-1] < len(marked):
                    at = cuts[-1] + chunk
                    at = max(at, marked.find(SPACE, at, at + MARGIN))  # few states meet where a word begins
                    while marked[at - 1:at + 1] == SPACE * 2:  # a run of spaces stays together
                        at += 1
                    cuts.append(min(at, len(marked)))
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    yield pa.RecordBatch.from_pylist(
                        [{"row": row, "chunk": k, "text": marked[max(0, a - MARGIN):b + MARGIN], "start": min(a, MARGIN),
                          "size": b - a}], _arrow(_CHUNKS))
    return cut


def _arrow(schema: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(x.split()[0], kinds[x.split()[1]]) for x in schema.split(", ")])


def _write(matrix: dict) -> str:
    return ";".join(f"{a},{b}>" + " ".join(f"{c},{d}" for c, d in over) for (a, b), over in matrix.items() if over)


def _read(text: str) -> dict:
    state = lambda x: tuple(map(int, x.split(",")))
    return {state(a): [state(b) for b in over.split()] for a, over in (line.split(">") for line in text.split(";"))}


def _combined(parts: pd.DataFrame) -> pd.DataFrame:
    """The matrix of neighbouring chunks together."""
    parts = parts.sort_values("chunk")
    return pd.DataFrame({"row": parts["row"][:1], "chunk": parts["group"][:1],
                         "matrix": _write(functools.reduce(combine, map(_read, parts["matrix"])))})


def _between_chunks(parts: pd.DataFrame) -> pd.DataFrame:
    """For neighbouring chunks, the states over each one's beginning and end on the path
    that leads from ``begin`` to ``end``, the states at either end of them all."""
    parts = parts.sort_values("chunk")
    matrices, state = list(map(_read, parts["matrix"])), tuple(map(int, parts["end"].iloc[0].split(",")))
    reached = [{tuple(map(int, parts["begin"].iloc[0].split(",")))}]
    for matrix in matrices[:-1]:
        reached.append({b for a in reached[-1] for b in matrix.get(a, ())})
    states = [state]
    for matrix, before in zip(matrices[::-1], reached[::-1]):
        state = next(a for a in sorted(before) if state in matrix.get(a, ()))
        states.append(state)
    names = [f"{a},{b}" for a, b in states[::-1]]
    return pd.DataFrame({"row": parts["row"], "chunk": parts["chunk"], "begin": names[:-1], "end": names[1:]})


def boundary_states(matrices: DataFrame, folder: str) -> DataFrame:
    """(row, chunk, begin, end): the states over both ends of every chunk on its text's path.

    A scan in rounds: matrices of ``FAN_IN`` neighbours are combined until a text has one,
    which tells its last state; then each round hands the states at both ends of a group
    down to its members.  No task holds more than ``FAN_IN`` matrices of a text.
    """
    def grouped(members: DataFrame) -> DataFrame:
        return members.withColumn("group", F.floor(F.col("chunk") / FAN_IN))
    rounds = [stored(matrices, f"{folder}/matrices-0")]
    while not rounds[-1].filter("chunk > 0").isEmpty():
        rounds.append(stored(grouped(rounds[-1]).groupBy("row", "group").applyInPandas(
            lambda parts: _combined(parts), "row long, chunk long, matrix string"), f"{folder}/matrices-{len(rounds)}"))

    @F.udf("string")
    def last(matrix):
        return "{},{}".format(*min(b for b in _read(matrix)[0, -1] if b[0] == 0))
    states = rounds.pop().select("row", "chunk", F.lit("0,-1").alias("begin"), last("matrix").alias("end"))
    for members in reversed(rounds):
        above = states.withColumnRenamed("chunk", "group")
        states = grouped(members).join(above, ["row", "group"]).groupBy("row", "group").applyInPandas(
            lambda parts: _between_chunks(parts), "row long, chunk long, begin string, end string")
    return states


def encode_texts(docs: DataFrame, model: bytes, doc_id: str = "doc_id", text: str = "text",
                 chunk: int = CHUNK) -> DataFrame:
    """(doc_id, token_ids, round_trip) for every row of ``docs``.

    ``round_trip`` tells whether decoding gives the text back, which fails only for
    texts that hold the model's own mark for a space.  A null text has null pieces
    and an empty one none.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(model)  # a file of a fixed size
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    long_text = F.coalesce(F.length("text") > chunk, F.lit(False))

    def short(batches):
        words = loaded(vocabulary.value)
        for part in blocks(batches, parts=2):  # words as Python strings take several times the text's bytes
            texts = part.column(1).to_pylist()
            offsets, ids = words.encode([t or "" for t in texts])
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids),
                                             mask=pa.array([t is None for t in texts]))
            same = [t is None or words.decode(ids[a:b].tolist()) == t for t, a, b in zip(texts, offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([part.column(0), lists, pa.array(same)], ["doc_id", "token_ids", "round_trip"])
    encoded = docs.filter(~long_text).mapInArrow(short, "doc_id long, token_ids array<int>, round_trip boolean")

    folder = scratch_dir(spark, "pieces")
    long_docs = docs.filter(long_text).withColumn("row", F.monotonically_increasing_id())
    chunks = stored(long_docs.select("row", "text").mapInArrow(_cut(chunk), _CHUNKS), f"{folder}/chunks")
    names = stored(long_docs.select("row", "doc_id", F.contains("text", F.lit(SPACE)).alias("marked")), f"{folder}/rows")

    def matrices(batches):
        words = loaded(vocabulary.value)
        for batch in batches:
            out = [_write(transfer(words, text, start, start + size))
                   for text, start, size in zip(*(batch.column(k).to_pylist() for k in (2, 3, 4)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(out)], ["row", "chunk", "matrix"])

    def trace(batches):
        words = loaded(vocabulary.value)
        for batch in batches:
            ids, same = [], []
            for x in batch.to_pylist():
                (reach, piece), (next_reach, next_piece) = (map(int, x[side].split(",")) for side in ("begin", "end"))
                begin, end = x["start"] + reach, x["start"] + x["size"] + next_reach
                found = words.between(x["text"], begin, piece, end, next_piece)
                ids.append(found)
                same.append(b"".join(map(words.decoded.__getitem__, found)) == x["text"][begin:end].replace(SPACE, " ").encode())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(ids, pa.list_(pa.int32())), pa.array(same)],
                                             ["row", "chunk", "ids", "same"])
    paths = boundary_states(chunks.mapInArrow(matrices, "row long, chunk long, matrix string"), folder)
    traced = chunks.join(paths, ["row", "chunk"]).mapInArrow(trace, "row long, chunk long, ids array<int>, same boolean")
    whole = traced.groupBy("row").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "ids"))), lambda x: x["ids"])).alias("token_ids"),
        F.min("same").alias("round_trip"))
    return encoded.unionByName(whole.join(names, "row").select(
        "doc_id", "token_ids", (F.col("round_trip") & ~F.col("marked")).alias("round_trip")))


def decode_texts(encoded: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, text) from (doc_id, token_ids)."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(batches):
        words = loaded(vocabulary.value)
        for batch in batches:
            texts = [None if ids is None else words.decode(ids) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])
    return encoded.select("doc_id", "token_ids").mapInArrow(decode, "doc_id long, text string")


def read_model(path: str | None = None) -> bytes:
    """A SentencePiece model file; by default the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of every document."""
    return encode_texts(read_table(spark, tables_dir, "documents"), read_model()).select(
        "doc_id", F.coalesce(F.size("token_ids"), F.lit(0)).alias("n_tokens"), "token_ids", "round_trip")
