"""Quality classifier: gradient-boosted trees over statistics of whole texts.

Trees are grown level by level from histograms of binned statistics and
stored as flat arrays, so a batch of texts descends all trees at once by
array lookups.  The model sees nothing but the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.shingles import distinct, mix, word_hashes
from vaultline.llm.tables import utf8

FEATURES = [
    "log_bytes", "log_words", "word_bytes", "upper", "lower", "digit", "blank", "line_feed", "stop", "comma",
    "mark", "other_ascii", "non_ascii", "control", "distinct_words", "distinct_pairs", "top_word", "distinct_lines", "line_bytes", "letters_entropy",
]

_KINDS = np.full(256, 7)  # marks that rarely occur in prose
_KINDS[65:91], _KINDS[97:123], _KINDS[48:58], _KINDS[[9, 32]], _KINDS[[10, 13]] = 0, 1, 2, 3, 4
_KINDS[46], _KINDS[44], _KINDS[[33, 34, 39, 40, 41, 45, 58, 59, 63]] = 5, 6, 10
_KINDS[128:], _KINDS[[*range(9), 11, 12, *range(14, 32), 127]] = 8, 9


def text_statistics(texts: list[bytes | None]) -> np.ndarray:
    """A row of FEATURES for each text; None counts as empty, whose statistics are all 0."""
    rows = np.zeros((len(texts), len(FEATURES)), dtype=np.float32)
    for row, text, words in zip(rows, texts, word_hashes(texts), strict=True):
        if not text:
            continue
        n = len(text)
        counts = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
        share = np.bincount(_KINDS, weights=counts, minlength=11) / n
        row[0], row[1], row[2] = np.log1p(n), np.log1p(len(words)), n / (len(words) + 1)
        row[3:10], row[10], row[11], row[12], row[13] = share[:7], share[10], share[7], share[8], share[9]
        if len(words):
            ordered = np.sort(words)
            edges = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]]))
            row[14], row[16] = (len(edges) - 1) / len(words), np.diff(edges).max() / len(words)
            row[15] = len(distinct(mix(words[:-1]) + words[1:])) / (len(words) - 1) if len(words) > 1 else 1
        lines = text.split(b"\n")
        row[17], row[18] = len(set(lines)) / len(lines), np.log1p(n / len(lines))
        used = counts[counts > 0] / n
        row[19] = -(used * np.log(used)).sum()
    return rows


@dataclass
class BoostedTrees:
    """Complete binary trees as arrays: node i has the children 2i+1 and 2i+2."""

    start: float
    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes)
    leaf: np.ndarray  # (trees, leaves)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(rows), self.start)
        at_row = np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(rows) and node[0] < len(feature):
                node = 2 * node + 1 + (rows[at_row, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, l2: float = 1.0) -> BoostedTrees:
    """Histogram gradient boosting of the logistic loss.

    Without rows the score is 0.5; with rows of one label only, it leans to
    that label without being certain.
    """
    prior = (labels.sum() + 0.5) / (len(labels) + 1)
    inner = 2**depth - 1
    model = BoostedTrees(float(np.log(prior / (1 - prior))), np.zeros((trees, inner), dtype=np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    if len(labels) == 0 or labels.min() == labels.max():
        return model
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, rows.T, strict=True)], axis=1)
    width = rows.shape[1]
    slots = binned + np.arange(width) * bins
    total = np.full(len(labels), model.start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, hessian = labels - p, p * (1 - p)
        node = np.zeros(len(labels), dtype=np.int64)
        for level in range(depth):
            nodes, first = 2**level, 2**level - 1
            at = ((node - first)[:, None] * (width * bins) + slots).ravel()
            sums = [np.bincount(at, weights=np.repeat(x, width), minlength=nodes * width * bins).reshape(nodes, width, bins) for x in (gradient, hessian)]
            g, h = (x.cumsum(axis=2) for x in sums)
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + l2) + (g_all - g) ** 2 / (h_all - h + l2) - g_all**2 / (h_all + l2)
            gain[(h < 1) | (h_all - h < 1)] = 0
            for k in range(nodes):
                best = int(gain[k].argmax())
                f, cut = divmod(best, bins)
                if gain[k, f, cut] > 1e-9 and cut < len(cuts[f]):
                    model.feature[t, first + k], model.threshold[t, first + k] = f, cuts[f][cut]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), model.feature[t, node]] > model.threshold[t, node])
        leaf = node - inner
        g, h = (np.bincount(leaf, weights=x, minlength=inner + 1) for x in (gradient, hessian))
        model.leaf[t] = rate * g / (h + l2)
        total += model.leaf[t][leaf]
    return model


def held_out(doc_id: str | Column) -> Column:
    """Whether a document's label is kept for evaluation: a third of them, by a hash of the id."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> BoostedTrees:
    """Learn from labelled documents that are not held out.

    ``labels`` has doc_id and quality (0 or 1); a document with contradicting
    labels takes no part.  At most ``max_rows`` of them, chosen by a hash of
    doc_id, are used, so what the training holds in memory is bounded.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
    known = known.groupBy("doc_id").agg(F.min("quality").alias("label"), F.max("quality").alias("_most")).where("label = _most")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).select("doc_id", "label")

    @F.arrow_udf("array<float>")
    def statistics(texts: pa.Array) -> pa.Array:
        return pa.array(list(text_statistics(utf8(texts))), pa.list_(pa.float32()))

    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", statistics("text").alias("row")).toArrow()
    rows = np.array(found["row"].to_pylist(), dtype=np.float32).reshape(len(found), len(FEATURES))
    order = np.lexsort((*rows.T, found["doc_id"].to_numpy()))
    return fit_trees(rows[order], found["label"].to_numpy()[order].astype(float))


def quality_score(model: BoostedTrees, text: str | Column) -> Column:
    """Probability that a whole text is of good quality."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(text_statistics(utf8(texts))), pa.float64())

    return score(text)
