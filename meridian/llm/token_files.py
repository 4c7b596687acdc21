"""Token ids in bit-packed files.

Ids take the fewest bits that hold the vocabulary.  A file is a sequence of blocks of
``BLOCK_IDS`` ids, then an index and a tail of fixed length::

    block 0, newline, block 1, newline, ..., index, newline, tail, newline
    index: offset of each block | number of each document | its first id in the file
    tail:  b"PACKED01", bits, ids in a block, ids, documents, blocks, offset of the index

All numbers are little-endian; those of the index and tail have 64 bits.  As every
id has the same width, any stretch of ids is unpacked from the blocks that hold it
without reading others, from a memory map too.  Documents are in ascending order over
the files in the order of their names, and may span blocks but not files.  The newlines
come from Spark's text writer, which commits the files on any storage.
"""

from __future__ import annotations

import os
import struct
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from meridian.llm.common import blocks, read_table, stored
from meridian.session import scratch_dir

#: Ids in a block; a multiple of 8, so that blocks end on whole bytes.
BLOCK_IDS = 65_536
#: Text that a file holds, about.  Readers take a file at once.
TEXT_BYTES = 32_000_000
#: Words whose ids a task remembers, about.
KNOWN_WORDS = 300_000
#: Stands for a null document number.
NO_NUMBER = -2 ** 63
_TAIL = "<8s6Q"
_MAGIC = b"PACKED01"


def bits_for(vocabulary: int) -> int:
    return max(1, int(vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The ids one after the other, lowest bits first, each in ``bits`` bits."""
    raw = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    return np.packbits(np.unpackbits(raw, axis=1, count=bits, bitorder="little"), bitorder="little").tobytes()


def unpack(data, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed bytes, as unsigned 32-bit integers."""
    flat = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little")
    wide = np.zeros((count, 32), np.uint8)
    wide[:, :bits] = flat.reshape(count, bits)
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").reshape(-1)


class PackedFile:
    """Random access to one file, given as bytes or as a ``numpy.memmap``."""

    def __init__(self, data):
        self.data = memoryview(data)
        magic, self.bits, self.block, self.size, n_docs, n_blocks, start = struct.unpack(
            _TAIL, self.data[-struct.calcsize(_TAIL) - 1:-1])
        if magic != _MAGIC:
            raise ValueError("not a file of packed token ids")
        index = np.frombuffer(self.data[start:start + 8 * (n_blocks + 2 * n_docs)], "<i8")
        self.offsets, self.numbers, self.starts = np.split(index, [n_blocks, n_blocks + n_docs])
        self.ends = np.r_[self.starts[1:], self.size]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``, counted over the whole file."""
        parts = []
        while start < stop:
            block, inside = divmod(start, self.block)
            count = min(stop - start, self.block - inside)
            first = inside - inside % 8  # a whole byte begins here at any width
            at = int(self.offsets[block]) + first * self.bits // 8
            held = inside - first + count
            parts.append(unpack(self.data[at:at + -(-held * self.bits // 8)], self.bits, held)[inside - first:])
            start += count
        return np.concatenate(parts) if parts else np.zeros(0, "<u4")

    def document(self, k: int) -> np.ndarray:
        """The ids of the k-th document of the file."""
        return self.ids(int(self.starts[k]), int(self.ends[k]))


class WordIds:
    """Ids of texts from a byte-level tokenizer that drops white space and case and splits
    at white space, before ASCII marks that follow letters, and around digits.  Each
    distinct word is encoded once and remembered."""

    def __init__(self, tokenizer, end: int):
        from tokenizers.pre_tokenizers import ByteLevel
        self.tokenizer, self.end, self.byte_level = tokenizer, end, ByteLevel(add_prefix_space=False, use_regex=False)
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        """Start with one word, number 0: the end of a text."""
        self.known, self.ids = {}, pa.array([[self.end]], pa.list_(pa.uint32()))

    def encode(self, word: str) -> list[int]:
        if word.isalpha() and word.islower() and (word.isascii() or max(word) < "\u0250"):
            # Small Latin letters: nothing to normalise or split.
            plain = word if word.isascii() else self.byte_level.pre_tokenize_str(word)[0][0]
            return [t.id for t in self.tokenizer.model.tokenize(plain)]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def learn(self, words: list[str]) -> np.ndarray:
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        new = [w for w in words if w not in self.known]
        if new:
            self.known.update(zip(new, range(len(self.ids), len(self.ids) + len(new))))
            self.ids = pa.concat_arrays([self.ids, pa.array(map(self.encode, new), self.ids.type)])
        return np.fromiter(map(self.known.__getitem__, words), np.int32, len(words))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not any(pc.any(pc.match_substring(texts, s)).as_py() for s in self.special):
            # Names of special tokens stay whole; elsewhere smaller words are fewer words.
            texts = pc.replace_substring_regex(pc.ascii_lower(texts), r"([0-9])", r" \1 ")
            texts = pc.replace_substring_regex(texts, r"(\pL)([!-/:-@\[-`{-~])", r"\1 \2")
        lists = pc.ascii_split_whitespace(texts)
        offsets = lists.offsets.to_numpy().astype(np.int64)
        coded = lists.values.slice(offsets[0], offsets[-1] - offsets[0]).dictionary_encode()
        offsets = offsets - offsets[0]
        codes = np.insert(self.learn(coded.dictionary.to_pylist())[coded.indices.to_numpy()], offsets[1:], 0)
        found = self.ids.take(pa.array(codes))
        return found.flatten().to_numpy(), np.diff(found.offsets.to_numpy()[offsets + np.arange(len(offsets))])


def text_ids(tokenizer, end: int):
    """A function from texts to their ids, end to end, and the number of each."""
    def find(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids + [end] for e in tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
        return np.array([i for x in found for i in x], "<u4"), np.array([len(x) for x in found], np.int64)
    return find


def encoder(tokenizer_json: str, end: int, by_word: bool):
    """A function from Arrow batches of (doc_id, text) to (doc_id, n_tokens, ids): every
    whole text as token ids and the id ``end``.

    ``by_word`` is several times faster, but only right for tokenizers that split as
    ``WordIds`` says; ``word_bpe_49k.json`` is one.
    ``ids`` has 16 bits an id if the vocabulary allows, else 32.  A null text is empty.
    """
    def ids_of(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_str(tokenizer_json)
        kind = id_type(tokenizer.get_vocab_size())
        find = (WordIds if by_word else text_ids)(tokenizer, end)
        for block in blocks(batches):
            ids, counts = find(pc.fill_null(block.column(1), ""))
            ids = ids.astype(kind)
            ends = np.r_[0, np.cumsum(counts)] * ids.itemsize
            packed = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(counts), [None, pa.py_buffer(ends.astype("<i8")), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([block.column(0), pa.array(counts, pa.int64()), packed.cast(pa.binary())],
                                             ["doc_id", "n_tokens", "ids"])
    return ids_of


def id_type(vocabulary: int) -> str:
    return "<u2" if bits_for(vocabulary) <= 16 else "<u4"


def write_files(docs: DataFrame, path: str, tokenizer_json: str, end: int, by_word: bool = False,
                doc_id: str = "doc_id", text: str = "text", text_bytes: int = TEXT_BYTES) -> None:
    """Write all documents as packed files under ``path`` in ascending order.

    Null numbers come first and repeated ones are kept.  Empty files hold nothing.
    """
    from tokenizers import Tokenizer
    vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab_size()
    bits, kind, encoded = bits_for(vocabulary), id_type(vocabulary), encoder(tokenizer_json, end, by_word)

    def parts(batches):
        """The pieces of one file; the writer puts a newline after each."""
        held, waiting, offsets, numbers, counts, at = [], 0, [], [], [], 0
        for batch in encoded(batches):
            numbers.append(pc.fill_null(batch.column(0), NO_NUMBER).to_numpy())
            counts.append(batch.column(1).to_numpy())
            for data in batch.column(2):
                held.append(np.frombuffer(data.as_buffer(), kind))
                waiting += len(held[-1])
                if waiting >= BLOCK_IDS:
                    ids = np.concatenate(held)
                    whole = len(ids) - len(ids) % BLOCK_IDS
                    for k in range(0, whole, BLOCK_IDS):
                        offsets.append(at)
                        yield (piece := pack(ids[k:k + BLOCK_IDS], bits))
                        at += len(piece) + 1
                    held, waiting = [ids[whole:].copy()], len(ids) - whole
        if not numbers:
            return
        if waiting:
            offsets.append(at)
            yield (piece := pack(np.concatenate(held), bits))
            at += len(piece) + 1
        counts = np.concatenate(counts)
        ends = np.cumsum(counts)
        yield np.concatenate([np.array(offsets), *numbers, ends - counts]).astype("<i8").tobytes()
        yield struct.pack(_TAIL, _MAGIC, bits, BLOCK_IDS, ends[-1] if len(ends) else 0, len(counts), len(offsets), at)

    def rows(batches):
        for piece in parts(batches):
            yield pa.RecordBatch.from_arrays([pa.array([piece], pa.binary())], ["value"])

    told = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    files = max(1, -(-(told.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // text_bytes))
    # A number that very many rows share is spread over several files.
    order = ["doc_id", F.xxhash64("text")]
    (told.repartitionByRange(files, *order).sortWithinPartitions(*order).mapInArrow(rows, "value binary")
     .select(F.col("value").cast("string"))
     .write.option("maxRecordsPerFile", 0).option("compression", "none").text(path))


def read_documents(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """What the files under ``path`` hold: doc_id, start (ids of all documents
    before), n_tokens and ids_crc32 (of the ids as 32-bit integers)."""
    def documents(batches):
        for batch in batches:
            for number, content in zip(batch.column(0), batch.column(1)):
                file = PackedFile(content.as_buffer())
                sums, held, first = [], np.zeros(0, "<u4"), 0
                for start, end in zip(file.starts.tolist(), file.ends.tolist()):
                    if end > first + len(held):  # unpack block by block, not document by document
                        first, held = start, file.ids(start, min(file.size, max(end, start + file.block)))
                    sums.append(zlib.crc32(held[start - first:end - first]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number.as_py()] * len(sums), pa.int32()),
                     pa.array(file.numbers, mask=file.numbers == NO_NUMBER), pa.array(file.starts),
                     pa.array(file.ends - file.starts), pa.array(sums, pa.int64())],
                    ["file", "doc_id", "start", "n_tokens", "ids_crc32"])
    number = F.regexp_extract(F.col("_metadata.file_name"), r"^part-(\d+)", 1).cast("int")
    found = stored(
        spark.read.format("binaryFile").load(path).filter("length > 0").select(number.alias("file"), "content").mapInArrow(
            documents, "file int, doc_id long, start long, n_tokens long, ids_crc32 long"),
        f"{folder or scratch_dir(spark, 'token-files')}/documents")
    sizes = found.groupBy(F.col("file").alias("_file")).agg(F.sum("n_tokens").alias("_ids"))
    before = W.orderBy("_file").rowsBetween(W.unboundedPreceding, -1)  # one row for each file
    return found.join(sizes.select("_file", F.coalesce(F.sum("_ids").over(before), F.lit(0)).alias("_before")),
                      F.col("file") == F.col("_file")).select(
        "doc_id", (F.col("start") + F.col("_before")).alias("start"), "n_tokens", "ids_crc32")


def token_files_query(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as packed ids, read back from the files.  ``tokenizer`` is a file of
    the tokenizers library, by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        model = file.read()
    folder = scratch_dir(spark, "token-files")
    write_files(read_table(spark, tables_dir, "documents"), f"{folder}/packed", model, end=1, by_word=True)
    return read_documents(spark, f"{folder}/packed", folder)
