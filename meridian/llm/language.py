"""Language of a text by a bidirectional gated recurrent network over bytes.

Two recurrent layers read fixed windows of a text's UTF-8 bytes, one forwards and
one backwards, and label every position; a document's probabilities are the
averages over its positions.  The network is trained in numpy by backpropagation
through time on a bounded sample of labelled documents.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.common import blocks, held_out, read_table

WINDOW = 64
HIDDEN = 8
#: Bounds of the training sample: documents of each language, windows of each document.
FIT_DOCUMENTS = 400
FIT_WINDOWS = 12
#: Windows that a task runs through the network together.
BATCH_WINDOWS = 2_048
UNDETERMINED = "und"



def _bounded(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|), a bounded activation that costs a division instead of an exponential."""
    return x / (np.abs(x) + 1)


class ByteNetwork:
    """Weights, forward pass and gradients.

    Each direction has ``inputs`` (a column for each byte value with what it adds to
    the update gate, reset gate and candidate) and ``hidden`` (from the last state
    to the same three); ``out`` maps both states to the languages.  Windows are the
    last axis of all arrays, so every operation runs along contiguous memory.
    """

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        make = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.languages = languages
        self.weights = {"inputs0": make(3 * HIDDEN, 256), "hidden0": make(3 * HIDDEN, HIDDEN),
                        "inputs1": make(3 * HIDDEN, 256), "hidden1": make(3 * HIDDEN, HIDDEN),
                        "out": make(len(languages), 2 * HIDDEN), "bias": np.zeros((len(languages), 1), np.float32)}

    def _read(self, side: int, data: np.ndarray, states: np.ndarray, keep: list | None = None) -> None:
        """Fill ``states`` (length, HIDDEN, windows) after each byte; ``data`` has a row for each step."""
        inputs, hidden = self.weights[f"inputs{side}"], self.weights[f"hidden{side}"]
        h = np.zeros((HIDDEN, data.shape[1]), np.float32)
        for t in range(len(data)):
            x, s = inputs.take(data[t], axis=1, mode="clip"), hidden @ h
            x[:2 * HIDDEN] += s[:2 * HIDDEN]
            gates = _bounded(x[:2 * HIDDEN])
            gates += 1
            gates *= 0.5
            z, r = gates[:HIDDEN], gates[HIDDEN:]
            c = r * s[2 * HIDDEN:]
            c += x[2 * HIDDEN:]
            c = _bounded(c)
            if keep is not None:
                keep.append((h, z, r, c, s[2 * HIDDEN:]))
            h = h - c
            h *= z
            h += c
            states[t] = h

    def positions(self, windows: np.ndarray, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities of every byte, (length, languages, windows), and both states."""
        data = np.ascontiguousarray(windows.T).astype(np.intp)
        states = np.empty((len(data), 2 * HIDDEN, data.shape[1]), np.float32)
        self._read(0, data, states[:, :HIDDEN], keep and keep[0])
        self._read(1, data[::-1], states[::-1, HIDDEN:], keep and keep[1])
        p = self.weights["out"] @ states
        p += self.weights["bias"]
        p -= p.max(axis=1, keepdims=True)
        np.exp(p, out=p)
        p /= p.sum(axis=1, keepdims=True)
        return p, states

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean log loss over all positions and its gradients, back through time."""
        keep = ([], [])
        p, states = self.positions(windows, keep)
        steps, _, n = p.shape
        loss = -float(np.log(p[:, labels, np.arange(n)] + 1e-9).mean())
        d = p.copy()
        d[:, labels, np.arange(n)] -= 1
        d /= steps * n
        g = {"out": np.einsum("tln,thn->lh", d, states, optimize=True), "bias": d.sum(axis=(0, 2))[:, None]}
        d_states = self.weights["out"].T @ d
        data = windows.T
        for side in (0, 1):
            own, seen = d_states[:, side * HIDDEN:(side + 1) * HIDDEN], data
            if side:
                own, seen = own[::-1], seen[::-1]
            hidden = self.weights[f"hidden{side}"]
            g_hidden, steps_in = np.zeros_like(hidden), np.empty((steps, 3 * HIDDEN, n), np.float32)
            dh = np.zeros((HIDDEN, n), np.float32)
            for t in range(steps - 1, -1, -1):
                h, z, r, c, s = keep[side][t]
                dh = dh + own[t]
                dc = dh * (1 - z) * (1 - np.abs(c)) ** 2
                dz = dh * (h - c) * (1 - np.abs(2 * z - 1)) ** 2 / 2
                dr = dc * s * (1 - np.abs(2 * r - 1)) ** 2 / 2
                steps_in[t] = np.concatenate([dz, dr, dc])
                ds = np.concatenate([dz, dr, dc * r])
                g_hidden += ds @ h.T
                dh = dh * z + hidden.T @ ds
            flat, at = steps_in.transpose(1, 0, 2).reshape(3 * HIDDEN, -1), seen.reshape(-1)
            g[f"inputs{side}"] = np.stack([np.bincount(at, row, 256) for row in flat]).astype(np.float32)
            g[f"hidden{side}"] = g_hidden
        return loss, g

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int = 300, batch: int = 192,
            rate: float = 0.02, seed: int = 0) -> "ByteNetwork":
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(windows), batch)
            _, g = self.gradients(windows[chosen], labels[chosen])
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, w in self.weights.items():
                d = np.clip(g[k], -1, 1)
                first[k] = 0.9 * first[k] + 0.1 * d
                second[k] = 0.99 * second[k] + 0.01 * d * d
                w -= pace * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-7)
        return self

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Average probabilities of each text over all its bytes; zeros for empty texts."""
        lengths = np.array([len(t) for t in texts], np.int64)
        counts = -(-lengths // WINDOW)
        data = np.frombuffer(b"".join(t.ljust(c * WINDOW) for t, c in zip(texts, counts)), np.uint8).reshape(-1, WINDOW)
        owner = np.repeat(np.arange(len(texts)), counts)
        used = np.minimum(WINDOW, lengths[owner] - WINDOW * (np.arange(len(owner)) - np.r_[0, np.cumsum(counts)][owner]))
        total = np.zeros((len(texts), len(self.languages)))
        for a in range(0, len(data), BATCH_WINDOWS):
            p, _ = self.positions(data[a:a + BATCH_WINDOWS])
            p *= (np.arange(WINDOW)[:, None] < used[a:a + BATCH_WINDOWS])[:, None, :]
            for k, sums in enumerate(p.sum(axis=0)):
                total[:, k] += np.bincount(owner[a:a + BATCH_WINDOWS], sums, len(texts))
        return total / np.maximum(lengths, 1)[:, None]


def train_language(docs: DataFrame, seed: int = 0) -> ByteNetwork | None:
    """Fit the network on documents that are not held out and have a language.

    About ``FIT_DOCUMENTS`` documents of each language are drawn by a hash of
    doc_id and ``FIT_WINDOWS`` windows of each are used.  None without any.
    """
    labelled = docs.select("doc_id", "lang", F.col("text").cast("binary").alias("text")).filter(
        ~held_out(F.col("doc_id"))).filter("lang IS NOT NULL AND length(text) > 0")
    share = labelled.groupBy("lang").agg((F.lit(FIT_DOCUMENTS) / F.count(F.lit(1))).alias("_share"))
    # One row a language, no more than the network has outputs: texts need no shuffle.
    drawn = labelled.join(F.broadcast(share), "lang").filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("_share") * 1_000_000)

    def windows(batches):
        for part in blocks(batches):
            langs, cut = [], []
            for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                n = -(-len(text) // WINDOW)
                for k in np.unique(np.linspace(0, n - 1, FIT_WINDOWS).astype(int)):
                    langs.append(lang)
                    cut.append(text[k * WINDOW:(k + 1) * WINDOW].ljust(WINDOW))
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(cut, pa.binary())], ["lang", "bytes"])
    sample = drawn.select("lang", "text").mapInArrow(windows, "lang string, bytes binary").toArrow()
    if not sample.num_rows:
        return None
    sample = sample.sort_by([("lang", "ascending"), ("bytes", "ascending")])
    languages, labels = np.unique(np.array(sample["lang"].to_pylist()), return_inverse=True)
    data = np.frombuffer(b"".join(sample["bytes"].to_pylist()), np.uint8).reshape(-1, WINDOW)
    return ByteNetwork([str(x) for x in languages], seed).fit(data, labels, seed=seed)


def predict_language(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """(doc_id, lang_pred, score) for every document; ``und`` with score 0 if a text
    is null or has no letter, or nothing was learned."""
    def predict(batches):
        for part in blocks(batches):
            texts = [t or "" for t in part.column(1).to_pylist()]
            found = np.array([network is not None and any(map(str.isalpha, t)) for t in texts], dtype=bool)
            langs, scores = np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
            if found.any():
                p = network.probabilities([t.encode() for t, ok in zip(texts, found) if ok])
                langs[found] = np.array(network.languages, dtype=object)[p.argmax(axis=1)]
                scores[found] = np.clip(p.max(axis=1), 0, 1)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(langs, pa.string()), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def language_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return predict_language(docs, train_language(docs)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
