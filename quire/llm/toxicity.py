"""A convolutional text classifier for toxic documents.

Words are hashed into a table of embeddings; filters of one, two and three words slide over
the whole text, the largest response of each filter counts, and a logistic layer turns these
into a score. The network is trained in numpy on a bounded sample of labelled documents and
then applied to every document in parallel. A part of the sample is held back to set, for
each language, the score above which a document is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.buffers import NOT_LETTER, find_words, row_blocks, text_buffers

# Labelled documents that the model is fitted on, chosen by a hash of their ids: as many as fit
# the memory of one machine. Words of small languages need many to be known.
MAX_LABELLED = 6000
BUCKET_BITS = 21
EMBEDDING = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
PADDING = max(WIDTHS) - 1
# Words in fewer training documents say nothing: a rare word tells training documents apart by
# chance. The limit is a count, not a share of the documents, which words of smaller languages miss.
MIN_DOCUMENTS = 5
MIN_PER_LANGUAGE = 20  # toxic documents that a language needs for a threshold of its own


@dataclass
class Network:
    """Weights of the classifier. Row 0 of the embeddings stands for padding and unknown words."""

    rows: np.ndarray  # from word bucket to embedding row
    embeddings: np.ndarray
    filters: dict[int, np.ndarray]  # by width: (width, embedding, filters)
    offsets: np.ndarray
    output: np.ndarray
    bias: float = 0.0
    thresholds: dict[str | None, float] = field(default_factory=dict)

    def responses(self, words: np.ndarray) -> np.ndarray:
        """Each filter's response at each word of a padded sequence."""
        x = self.embeddings[words]
        parts = []
        for width, weights in self.filters.items():
            y = x @ weights[0]
            for j in range(1, width):
                y[:-j] += x[j:] @ weights[j]
            parts.append(y)
        return np.concatenate(parts, axis=1) + self.offsets

    def score(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(np.maximum(pooled, 0) @ self.output + self.bias)))


def _buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word buckets of all rows, each row followed by padding (-1), and the row starts."""
    words = find_words(data, offsets, NOT_LETTER)
    rows = len(offsets) - 1
    starts = words.first + PADDING * np.arange(rows + 1)
    padded = np.full(len(words.hash) + PADDING * rows, -1, np.int32)
    place = np.arange(len(words.hash)) + PADDING * np.repeat(np.arange(rows), np.diff(words.first))
    padded[place] = (words.hash >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
    return padded, starts


def _sample_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word buckets and row starts of all texts, and each text's distinct buckets marked with its row.

    Works block by block, so that the working arrays stay small beside the sample.
    """
    data, offsets = text_buffers(texts)
    buckets, starts, seen = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], [np.zeros(0, np.int64)]
    for first, last in row_blocks(offsets):
        at = offsets[first : last + 1]
        found, begins = _buckets(data[at[0] : at[-1]], at - at[0])
        owner = np.repeat(np.arange(first, last), np.diff(begins))
        seen.append(np.unique((owner[found >= 0] << BUCKET_BITS) | found[found >= 0]))
        buckets.append(found)
        starts.append(begins[1:] + starts[-1][-1])
    return np.concatenate(buckets), np.concatenate(starts), np.concatenate(seen)


def train(texts: pa.Array, toxic: np.ndarray, languages: list[str | None], epochs: int = 4, seed: int = 5) -> Network:
    """Fit the network and the thresholds. Without labels of both kinds all scores are the toxic share."""
    random = np.random.default_rng(seed)
    buckets, starts, seen = _sample_words(texts)
    count = len(toxic)
    holding = np.bincount(seen & ((1 << BUCKET_BITS) - 1), minlength=1 << BUCKET_BITS)
    often = np.flatnonzero(holding >= MIN_DOCUMENTS)
    rows = np.zeros((1 << BUCKET_BITS) + 1, np.int32)  # the last one is for padding, -1
    rows[often] = np.arange(1, len(often) + 1)
    total = FILTERS * len(WIDTHS)
    embeddings = random.normal(0, 0.02, (len(often) + 1, EMBEDDING)).astype(np.float32)
    held = random.random(count) < 0.25
    embeddings[1:, 0] = _log_odds(seen, toxic, held)[often] / 2
    embeddings[0] = 0
    filters = {w: random.normal(0, 0.5, (w, EMBEDDING, FILTERS)).astype(np.float32) for w in WIDTHS}
    net = Network(rows, embeddings, filters, np.zeros(total, np.float32), random.normal(0, 0.3, total).astype(np.float32))
    share = (toxic.sum() + 0.5) / (count + 1)
    net.bias = float(np.log(share / (1 - share)))
    if not 0 < toxic.sum() < count:
        net.output[:] = 0
        return net
    words = rows[buckets]
    fitted = np.flatnonzero(~held)
    squares = {name: np.full_like(x, 1e-4) for name, x in _parameters(net).items()}
    for _ in range(epochs):
        random.shuffle(fitted)
        for at in range(0, len(fitted), 32):
            _step(net, squares, [words[starts[d] : starts[d + 1]] for d in fitted[at : at + 32]], toxic[fitted[at : at + 32]])
    pooled = np.stack([net.responses(words[starts[d] : starts[d + 1]]).max(axis=0) for d in np.flatnonzero(held)])
    net.thresholds = _thresholds(net.score(pooled), toxic[held], [languages[d] for d in np.flatnonzero(held)])
    return net


def _log_odds(seen: np.ndarray, toxic: np.ndarray, held: np.ndarray, prior: float = 10.0) -> np.ndarray:
    """How much likelier toxic documents hold each word than others do: the first embedding value to start from.

    Counts are padded with ``prior`` documents of the usual mix, so rare words start near 0.
    """
    owner, word = seen >> BUCKET_BITS, seen & ((1 << BUCKET_BITS) - 1)
    share = (toxic[~held].sum() + 0.5) / ((~held).sum() + 1)
    use = ~held[owner]
    bad = np.bincount(word[use], toxic[owner[use]], 1 << BUCKET_BITS)
    good = np.bincount(word[use], 1 - toxic[owner[use]], 1 << BUCKET_BITS)
    return np.log((bad / share + prior) / (good / (1 - share) + prior))


def _parameters(net: Network) -> dict:
    return {"embeddings": net.embeddings, "offsets": net.offsets, "output": net.output, **net.filters}


def _step(net: Network, squares: dict, documents: list[np.ndarray], toxic: np.ndarray, rate: float = 0.05) -> None:
    """One step of gradient descent with rates scaled by past gradients (AdaGrad)."""
    sizes = np.cumsum([0] + [len(d) for d in documents])
    words = np.concatenate(documents)
    found = net.responses(words)
    best = np.stack([a + found[a:b].argmax(axis=0) for a, b in zip(sizes[:-1], sizes[1:])])
    pooled = np.take_along_axis(found, best, axis=0)
    error = (net.score(pooled) - toxic).astype(np.float32) / len(documents)
    back = error[:, None] * net.output * (pooled > 0)
    change = {"output": error @ np.maximum(pooled, 0), "offsets": back.sum(axis=0)}
    moved = np.zeros_like(net.embeddings)
    for n, (width, weights) in enumerate(net.filters.items()):
        own = slice(n * FILTERS, (n + 1) * FILTERS)
        change[width] = np.empty_like(weights)
        for j in range(width):
            at = words[np.minimum(best[:, own] + j, len(words) - 1)]
            change[width][j] = np.einsum("dfe,df->ef", net.embeddings[at], back[:, own])
            np.add.at(moved, at, back[:, own, None] * weights[j].T)
    moved[0] = 0
    change["embeddings"] = moved
    for name, value in _parameters(net).items():
        squares[name] += change[name] ** 2
        value -= rate * change[name] / np.sqrt(squares[name])
    net.bias -= rate * float(error.sum())


def _thresholds(scores: np.ndarray, toxic: np.ndarray, languages: list[str | None]) -> dict[str | None, float]:
    """By language, the score that parts its labelled documents with the fewest errors; "" holds for all."""

    def best(some: np.ndarray) -> float:
        order = np.argsort(-scores[some])
        s, t = scores[some][order], toxic[some][order]
        errors = np.r_[t.sum(), t.sum() - np.cumsum(t) + np.cumsum(1 - t)]
        k = int(errors.argmin())
        edges = np.r_[1.0, s, 0.0]
        return float((edges[k] + edges[k + 1]) / 2)

    names = np.array([x or "" for x in languages])
    found = {"": best(np.ones(len(names), bool))}
    for name in set(names) - {""}:
        if toxic[names == name].sum() >= MIN_PER_LANGUAGE:
            found[name] = best(names == name)
    return found


def fit(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    label_col: str = "toxic", max_labelled: int = MAX_LABELLED,
) -> Network:
    """Train on the labelled documents, at most ``max_labelled`` of them; rows without a label are left out."""
    chosen = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).alias("_toxic"))
        .orderBy(F.xxhash64("_id"), "_id").limit(max_labelled)
    )
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), F.col(lang_col).alias("_lang"))
    sample = texts.join(F.broadcast(chosen), "_id").toArrow().sort_by("_id")  # at most max_labelled ids
    toxic = sample.column("_toxic").to_numpy().astype(np.float32)
    return train(sample.column("_text"), toxic, sample.column("_lang").to_pylist())


def _scores(texts: pa.Array, languages: pa.Array, net: Network) -> tuple[np.ndarray, np.ndarray]:
    """Each text's score and its language's threshold."""
    data, offsets = text_buffers(texts)
    scores = [np.zeros(0)]
    for first, last in row_blocks(offsets):
        at = offsets[first : last + 1]
        buckets, starts = _buckets(data[at[0] : at[-1]], at - at[0])
        scores.append(net.score(np.maximum.reduceat(net.responses(net.rows[buckets]), starts[:-1], axis=0)))
    common = net.thresholds.get("", 0.5)
    return np.concatenate(scores), np.array([net.thresholds.get(x or "", common) for x in languages.to_pylist()])


def score_documents(
    docs: DataFrame, net: Network, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
) -> DataFrame:
    """Per row: id, ``score`` (0 to 1), and its language's ``threshold``; texts are read whole.

    Null and empty texts get the score of a text without known words. The language decides
    only about the threshold; unknown ones have the common threshold.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, limits = _scores(batch.column(1), batch.column(2), net)
            columns = [batch.column(0), pa.array(scores, pa.float64()), pa.array(limits, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "score", "threshold"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col, lang_col).mapInArrow(scored, f"`{id_col}` {kind}, score double, threshold double")


def keep_clean(docs: DataFrame, net: Network, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose score stays below their language's threshold."""
    text, lang = docs.columns.index(text_col), docs.columns.index(lang_col)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, limits = _scores(batch.column(text), batch.column(lang), net)
            yield batch.filter(pa.array(scores < limits))

    return docs.mapInArrow(clean, docs.schema)
