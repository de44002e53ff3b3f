"""Language identification with a small bidirectional gated recurrent network over bytes.

Every byte of a text gets a distribution over the learned languages from a
network that reads the byte's word in both directions; a text's language is the
one with the largest mean log-probability over all its bytes.  The state starts
afresh at each word, so equal words get equal labels wherever they stand, and a
task runs the network once for each distinct word it meets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
# Bytes that the network reads at a time; a longer word is read in pieces.
SPAN = 24
# Distinct words whose labels a task remembers before it starts afresh.
REMEMBERED = 50_000
# Documents that a task unpacks at a time.
PIECE = 256


def _gates(x, h, U, hidden):
    """One step of a gated recurrent unit; x holds the byte's share of all three gates."""
    a = h @ U
    gate = 1 / (1 + np.exp(-(x[:, :2 * hidden] + a[:, :2 * hidden])))
    r, z = gate[:, :hidden], gate[:, hidden:]
    n = np.tanh(x[:, 2 * hidden:] + r * a[:, 2 * hidden:])
    return r, z, n, a[:, 2 * hidden:], (1 - z) * n + z * h


class ByteNetwork:
    """Two gated recurrent layers, one for each reading direction, and a softmax over languages."""

    def __init__(self, languages: list[str], hidden: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden
        self.p = {"b": np.zeros(len(languages), "f4"),
                  "V": rng.normal(0, 0.3, (2 * hidden, len(languages))).astype("f4")}
        for side in "lr":
            self.p["W" + side] = rng.normal(0, 0.3, (256, 3 * hidden)).astype("f4")
            self.p["U" + side] = rng.normal(0, hidden ** -0.5, (hidden, 3 * hidden)).astype("f4")

    def _read(self, codes, live, side, keep=False):
        """States after each byte of equally long rows; padding leaves the state as it is."""
        n, span = codes.shape
        h = np.zeros((n, self.hidden), "f4")
        states, steps = np.zeros((span, n, self.hidden), "f4"), []
        for t in range(span) if side == "l" else range(span - 1, -1, -1):
            on = live[:, t:t + 1]
            r, z, new, a, after = _gates(self.p["W" + side][codes[:, t]], h, self.p["U" + side], self.hidden)
            if keep:
                steps.append((t, on, r, z, new, a, h))
            h = np.where(on, after, h)
            states[t] = h
        return states, steps

    def _log_probs(self, left, right):
        s = np.concatenate([left, right], axis=2) @ self.p["V"] + self.p["b"]
        s -= s.max(axis=2, keepdims=True)
        return s - np.log(np.exp(s).sum(axis=2, keepdims=True))

    def label(self, codes, live):
        """Sum over each row's bytes of the log-probabilities of all languages."""
        scores = self._log_probs(self._read(codes, live, "l")[0], self._read(codes, live, "r")[0])
        return (scores * live.T[:, :, None]).sum(axis=0)

    def gradients(self, codes, live, truth):
        """Mean loss over all labelled bytes, and its gradients by backpropagation through time."""
        left, kept_l = self._read(codes, live, "l", keep=True)
        right, kept_r = self._read(codes, live, "r", keep=True)
        logp = self._log_probs(left, right)
        weight = (live.T / live.sum()).astype("f4")
        d = np.exp(logp)
        d[:, np.arange(len(truth)), truth] -= 1
        d *= weight[:, :, None]
        both = np.concatenate([left, right], axis=2)
        g = {"V": np.einsum("tnh,tnk->hk", both, d), "b": d.sum(axis=(0, 1))}
        dstates = d @ self.p["V"].T
        H = self.hidden
        for side, kept, dh_all in (("l", kept_l, dstates[:, :, :H]), ("r", kept_r, dstates[:, :, H:])):
            U = self.p["U" + side]
            gW, gU = np.zeros_like(self.p["W" + side]), np.zeros_like(U)
            dh = np.zeros((len(codes), H), "f4")
            for t, on, r, z, n, a, h in reversed(kept):
                dh = dh + dh_all[t]
                dn = dh * (1 - z) * (1 - n * n)
                dz = dh * (h - n) * z * (1 - z)
                dr = dn * a * r * (1 - r)
                dx = np.concatenate([dr, dz, dn], axis=1) * on
                da = np.concatenate([dr, dz, dn * r], axis=1) * on
                np.add.at(gW, codes[:, t], dx)
                gU += h.T @ da
                dh = np.where(on, dh * z + da @ U.T, dh)
            g["W" + side], g["U" + side] = gW, gU
        loss = -(logp[:, np.arange(len(truth)), truth] * weight).sum()
        return loss, g

    def fit(self, codes, live, truth, steps: int = 400, batch: int = 320, rate: float = 0.02, seed: int = 7):
        """Minimise the loss with Adam over random batches of words."""
        rng = np.random.default_rng(seed)
        m = {k: np.zeros_like(v) for k, v in self.p.items()}
        v2 = {k: np.zeros_like(v) for k, v in self.p.items()}
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(codes), batch)
            span = max(1, int(live[pick].sum(axis=1).max()))
            _, g = self.gradients(codes[pick, :span], live[pick, :span], truth[pick])
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, x in g.items():
                m[k] = 0.9 * m[k] + 0.1 * x
                v2[k] = 0.99 * v2[k] + 0.01 * x * x
                self.p[k] = (self.p[k] - pace * (m[k] / (1 - 0.9 ** step))
                             / (np.sqrt(v2[k] / (1 - 0.99 ** step)) + 1e-7)).astype("f4")
        return self


def _spans(words: list[str]):
    """Byte codes of words cut into spans, which bytes are real, and each span's word."""
    raw = [w.encode("utf-8", "replace") for w in words]
    pieces = [(i, b[k:k + SPAN]) for i, b in enumerate(raw) for k in range(0, len(b), SPAN)]
    lengths = np.array([len(b) for _, b in pieces], "i4")
    live = np.arange(SPAN) < lengths[:, None]
    codes = np.zeros((len(pieces), SPAN), "u1")
    codes[live] = np.frombuffer(b"".join(b for _, b in pieces), "u1")
    return codes, live, np.array([i for i, _ in pieces], "i8")


class WordLabels:
    """Language scores of words, computed once for each distinct word."""

    def __init__(self, network: ByteNetwork):
        self.network, self.rows = network, {}
        self.table = np.zeros((4096, len(network.languages)), "f4")

    def learn(self, texts: list[list[str]]) -> None:
        """Run the network over those words that have no scores yet."""
        if len(self.rows) > REMEMBERED:
            self.rows = {}
        new = sorted(set().union(*texts) - self.rows.keys())
        while len(self.table) < len(self.rows) + len(new):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        for at in range(0, len(new), 8192):
            part = new[at:at + 8192]
            codes, live, owner = _spans(part)
            found = np.zeros((len(part), len(self.network.languages)), "f4")
            order = np.argsort(live.sum(axis=1), kind="stable")
            for rows in np.array_split(order, max(1, len(order) // 2048)):
                span = int(live[rows].sum(axis=1).max())
                np.add.at(found, owner[rows], self.network.label(codes[rows, :span], live[rows, :span]))
            first = len(self.rows)
            self.table[first:first + len(part)] = found
            self.rows.update(zip(part, range(first, first + len(part))))

    def total(self, words: list[str]) -> np.ndarray:
        """Summed scores of learned words."""
        at = np.fromiter(map(self.rows.__getitem__, words), "i8", len(words))
        return self.table[at].sum(axis=0, dtype="f8")


def _blocks(texts: Iterator[str | None], size: int = 1 << 20) -> Iterator[list[tuple[int, list[str]]]]:
    """Words with the number of their text, in blocks of about ``size`` characters;
    a very long text is spread over several blocks."""
    block, held = [], 0
    for i, text in enumerate(texts):
        for at in range(0, len(text or ""), size):
            part = text[at:at + size]
            block.append((i, part.split()))
            held += len(part)
            if held >= size:
                yield block
                block, held = [], 0
    yield block


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, a few at a time: texts and their words take many times the memory of a batch."""
    for batch in batches:
        for at in range(0, batch.num_rows, PIECE):
            yield batch.slice(at, PIECE)


def _label_texts(texts: list[str | None], labels: WordLabels) -> tuple[list[str], list[float]]:
    if not labels.network.languages:
        return [UNDETERMINED] * len(texts), [0.0] * len(texts)
    totals = np.zeros((len(texts), len(labels.network.languages)))
    n_bytes = np.zeros(len(texts))
    for block in _blocks(texts):
        labels.learn([words for _, words in block])
        for i, words in block:
            totals[i] += labels.total(words)
            n_bytes[i] += len("".join(words).encode("utf-8", "replace"))
    names, scores = [], []
    for text, total, size in zip(texts, totals, n_bytes):
        if text is None or not any(map(str.isalpha, text)):
            names.append(UNDETERMINED)
            scores.append(0.0)
        else:
            pooled = np.exp((total - total.max()) / size)
            names.append(labels.network.languages[int(total.argmax())])
            scores.append(float(1 / pooled.sum()))
    return names, scores


def train_language_network(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                           max_docs: int = 1600, max_words: int = 250) -> ByteNetwork:
    """Train on a bounded sample of labelled documents.

    The sample takes up to ``max_docs`` documents, the same number of each
    language where there are enough, and about ``max_words`` words from all over each.  Rows with
    a null text or language, or a text without letters, teach nothing.  Without any
    labelled row the network has no language and every text stays undetermined.
    """
    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).cast("string").alias("text")) \
        .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    each = max(1, max_docs // max(1, len(counts)))
    share = {lang: min(1.0, 1.5 * each / n) for lang, n in counts.items()}
    # A word is taken by its place and not by chance, so that a rerun learns the same.
    words = F.filter(F.split("text", r"\s+"), lambda w: w != "")
    part = F.filter("words", lambda w, i: F.pmod(F.xxhash64(w, i), F.size("words")) < max_words)
    rows = known.sampleBy("lang", share, seed=11).limit(2 * max_docs).select("lang", words.alias("words")).select(
        "lang", F.array_join(part, " ").alias("text")).toPandas() if counts else None
    languages = sorted(counts)
    network = ByteNetwork(languages)
    if not languages or rows.empty:
        return ByteNetwork([])
    rows = rows.sort_values(["lang", "text"]).sample(frac=1, random_state=3).groupby("lang").head(each)
    words = [(w, languages.index(r.lang)) for r in rows.itertuples() for w in r.text.split()]
    if not words:
        return ByteNetwork([])
    codes, live, owner = _spans([w for w, _ in words])
    truth = np.array([k for _, k in words], "i8")[owner]
    order = np.random.default_rng(5).permutation(len(truth))
    share = np.bincount(truth, minlength=len(languages))
    even = np.concatenate([np.resize(order[truth[order] == k], share.max()) for k in range(len(languages)) if share[k]])
    return network.fit(codes[even], live[even], truth[even])


def predict_language(docs: DataFrame, network: ByteNetwork, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Language of every whole text: the id, ``lang_pred`` and ``score``.

    One row comes out for each row in, repeated rows and null ids included.  A
    text that is null or has no letter is ``und`` with score 0; equal scores go
    to the language that sorts first.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = WordLabels(network)
        for batch in _pieces(batches):
            names, scores = _label_texts(batch["text"].to_pylist(), labels)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["id", "lang_pred", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(label, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def with_known_language(docs: DataFrame, network: ByteNetwork, text_col: str = "text", min_score: float = 0.3) -> DataFrame:
    """The documents whose language the network recognises, with all their columns.

    Undetermined texts go, and so do those whose best language scores less than ``min_score``.
    """
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = WordLabels(network)
        for batch in _pieces(batches):
            names, scores = _label_texts(batch.column(at).to_pylist(), labels)
            yield batch.filter(pa.array([n != UNDETERMINED and s >= min_score for n, s in zip(names, scores)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
