"""Tell good documents from bad ones with two classifiers that teach each other.

One classifier sees the text: its words and how it is written. The other sees what is known about
the page: source, language, size and layout. Both start from the labelled documents of a bounded
sample. In each round either one labels the unlabelled documents that it is surest of, for the
other to learn from. Labelled documents that neither has learned from then fix how much each view
counts, which calibrates the joint score that all documents get.

Toxicity is a target of its own, whatever the page looks like: a document fails if it holds two words
that labelled toxic documents use and others hardly do. Counting them also serves languages with few
labels, where gradient steps leave rare words out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeaudit.llm.common import read_table, slices

#: Most labelled documents to learn from.
LABELLED = 8_000
#: Most unlabelled documents among which the views label for each other; all documents are scored.
UNLABELLED = 8_000
ROUNDS = 3
#: Share of the unlabelled documents that a view labels in each round, and how sure it must be.
TAUGHT, SURE = 0.1, 0.95
#: Documents with a lower score are rejected.
THRESHOLD = 0.5
#: Standard errors between good and bad documents from which on a word or a way of writing counts.
TELLING = 4.0

#: Toxic documents that must hold a word, and how many times their share must be that of others.
TOXIC_DOCS, TOXIC_RATIO = 3, 20.0

#: Slots for words; the slots after them are for ways of writing.
WORDS, STYLES, STEPS = 1 << 18, 8, 12
_DELETE = {
    "symbols": b"#*$%&|<>!",
    "capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "digits": b"0123456789",
    "stops": b".,;:?",
}


def word_slot(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) % WORDS


def distinct_words(raw: bytes) -> set[bytes]:
    return set(raw.lower().translate(None, b".,").split())


def style_slots(raw: bytes, words: list[bytes], distinct: int) -> list[int]:
    """A slot for the level of each way of writing: shares of characters, repeats, word length."""
    n, size = max(1, len(words)), max(1, len(raw))
    shares = [(len(raw) - len(raw.translate(None, d))) / size * 4 for d in _DELETE.values()]
    same = sum(map(bytes.__eq__, words, words[1:])) / n
    shares += [same * 2, distinct / n, min(size / n / 24, 1), min(n / 400, 1)]
    return [WORDS + k * STEPS + int(min(s, 0.999) ** 0.5 * STEPS) for k, s in enumerate(shares)]


def text_slots(text: str) -> list[int]:
    """Slots of the distinct words and of the ways of writing of a text."""
    raw = text.encode()
    words = raw.split()
    distinct = distinct_words(raw)
    return sorted({word_slot(w) for w in distinct}) + style_slots(raw, words, len(distinct))


def page_slots(lang: str | None, source: str | None, text: str) -> list[int]:
    """Slots of what is known about a page without reading its words."""
    size, lines = len(text), text.count("\n") + 1
    known = (f"lang {lang}", f"source {source}", f"size {size.bit_length()}", f"line {(size // lines).bit_length()}")
    return [word_slot(k.encode()) for k in known]


class WordWeights(dict):
    """Weights by word, looked up by hash when a word is new.

    The weights for quality and for toxicity are the two parts of a complex number: one look-up and
    one sum serve both.
    """

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: bytes) -> complex:
        weight = complex(self.weights[word_slot(word)])
        if len(self) < 500_000:
            self[word] = weight
        return weight


class Linear:
    """Logistic regression over the slots that tell good from bad, by gradient steps of adapted size."""

    def __init__(self) -> None:
        self.weights, self.bias = np.zeros(WORDS + STYLES * STEPS), 0.0

    def margins(self, slots: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(self.weights[slots]))
        return sums[cuts[1:]] - sums[cuts[:-1]] + self.bias

    def fit(self, slots: np.ndarray, cuts: np.ndarray, goal: np.ndarray, steps: int = 150) -> None:
        """Both classes weigh the same in all."""
        size, n, n_good = len(self.weights), len(goal), max(1.0, goal.sum())
        rows = np.repeat(np.arange(n), np.diff(cuts))
        every, good = np.bincount(slots, minlength=size), np.bincount(slots, goal[rows], size)
        n_bad, share = max(1.0, n - n_good), np.clip(every / n, 1e-9, 1 - 1e-9)
        error = np.sqrt(share * (1 - share) * (1 / n_good + 1 / n_bad))
        telling = np.abs(good / n_good - (every - good) / n_bad) >= TELLING * error
        used = telling[slots]
        slots, rows, cuts = slots[used], rows[used], np.append(0, np.cumsum(used))[cuts]
        weight = np.where(goal > 0.5, 0.5 / n_good, 0.5 / n_bad)
        self.__init__()
        squares, bias_square = np.full(size, 1e-8), 1e-8
        for _ in range(steps):
            miss = weight * (chance(self.margins(slots, cuts)) - goal)
            slope = np.bincount(slots, miss[rows], size) + 1e-6 * self.weights
            squares += slope**2
            bias_square += miss.sum() ** 2
            self.weights -= 0.2 * slope / np.sqrt(squares)
            self.bias -= 0.2 * miss.sum() / np.sqrt(bias_square)


def chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _rows(slots: np.ndarray, cuts: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    parts = [slots[cuts[i] : cuts[i + 1]] for i in which]
    return np.concatenate(parts), np.append(0, np.cumsum([len(p) for p in parts]))


def co_train(views: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> tuple[list[Linear], np.ndarray]:
    """The two classifiers, and the bias and weights that join their margins.

    ``labels`` holds 1, 0, or NaN where a document has none. Every fifth labelled document is held
    out for the joint score.
    """
    labelled, pool = np.flatnonzero(~np.isnan(labels)), np.flatnonzero(np.isnan(labels))
    held, learned = labelled[::5], np.setdiff1d(labelled, labelled[::5])
    taught = [labels.copy(), labels.copy()]
    models = [Linear(), Linear()]
    for step in range(ROUNDS + 1):
        for model, view, goal in zip(models, views, taught, strict=True):
            known = np.concatenate([learned, pool[~np.isnan(goal[pool])]])
            model.fit(*_rows(*view, known), goal[known])
        if step == ROUNDS or not len(pool):
            break
        for model, view, other in zip(models, views, reversed(taught), strict=True):
            sure = chance(model.margins(*_rows(*view, pool)))
            for goal, surety in ((1.0, sure), (0.0, 1 - sure)):
                best = np.argsort(-surety, kind="stable")[: max(1, int(TAUGHT * len(pool)))]
                other[pool[best[surety[best] >= SURE]]] = goal
    seen = np.stack([m.margins(*_rows(*v, held)) for m, v in zip(models, views, strict=True)])
    scale = 1 / np.maximum(seen.std(axis=1), 1e-6)
    seen = np.vstack([np.ones(len(held)), seen * scale[:, None]])
    joint = np.zeros(3)
    for _ in range(25):  # Newton's method; the small penalty keeps separable samples finite
        now = chance(joint @ seen)
        slope = seen @ (now - labels[held]) + 0.1 * joint
        joint = joint - np.linalg.solve((seen * (now * (1 - now))) @ seen.T + 0.1 * np.eye(3), slope)
    joint[1:] *= scale
    return models, joint


def toxic_words(slots: np.ndarray, cuts: np.ndarray, clean: np.ndarray) -> Linear:
    """A model whose margin turns negative with the second word that tells toxic documents.

    ``clean`` holds 1, 0 for toxic, or NaN where a document has no label.
    """
    goal = np.repeat(clean, np.diff(cuts))
    model = Linear()
    toxic, other = (np.bincount(slots[goal == k], minlength=len(model.weights)) for k in (0, 1))
    share = (toxic + 0.1) / ((clean == 0).sum() + 1), (other + 0.1) / ((clean == 1).sum() + 1)
    telling = (toxic >= TOXIC_DOCS) & (share[0] > TOXIC_RATIO * share[1])
    telling[WORDS:] = False
    model.weights[telling], model.bias = -4.0, 6.0
    return model


def sample_slots(docs: DataFrame, labels: DataFrame, most_labelled: int, most_unlabelled: int) -> tuple[list, list[np.ndarray]]:
    """Both views, and the labels for quality and for not being toxic, of up to ``most_labelled`` labelled
    and ``most_unlabelled`` other documents, chosen by a hash of the id."""
    labelled = (
        labels.filter("doc_id is not null and (quality is not null or toxic is not null)")
        .groupBy("doc_id")
        .agg(
            F.min((F.col("quality") == 1).cast("double")).alias("good"),
            F.min((F.col("toxic") == 0).cast("double")).alias("clean"),
        )
    )
    order = F.xxhash64("doc_id")
    ids = docs.select("doc_id").filter("doc_id is not null")
    known = labelled.join(ids, "doc_id", "left_semi").orderBy(order).limit(most_labelled)
    other = ids.join(labelled, "doc_id", "left_anti").orderBy(order).limit(most_unlabelled)
    other = other.withColumns({c: F.lit(None).cast("double") for c in ("good", "clean")})
    chosen = known.unionByName(other)  # as many rows as both limits allow

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = batch.to_pylist()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([text_slots(r["text"] or "") for r in rows], pa.list_(pa.int32())),
                    pa.array([page_slots(r["lang"], r["source"], r["text"] or "") for r in rows], pa.list_(pa.int32())),
                    batch.column("good"),
                    batch.column("clean"),
                ],
                ["doc_id", "words", "page", "good", "clean"],
            )

    table = (
        docs.select("doc_id", "text", "lang", "source")
        .join(F.broadcast(chosen), "doc_id")
        .mapInArrow(measure, "doc_id long, words array<int>, page array<int>, good double, clean double")
        .toArrow()
        .sort_by("doc_id")
    )
    views = []
    for name in ("words", "page"):
        column = table.column(name).combine_chunks()
        views.append((column.flatten().to_numpy(), np.append(0, np.cumsum(column.value_lengths().to_numpy()))))
    return views, [table.column(c).to_numpy(zero_copy_only=False).astype(float) for c in ("good", "clean")]


def classify(
    docs: DataFrame, labels: DataFrame, most_labelled: int = LABELLED, most_unlabelled: int = UNLABELLED
) -> DataFrame:
    """``doc_id, score, text_score, page_score, kept`` for every row of ``docs``.

    The views learn from up to ``most_labelled`` labelled documents and label up to ``most_unlabelled``
    others for each other; without others they learn from the labels alone.

    ``score`` is the lower of two chances: that a document is of good quality, and that it is not
    toxic. NULL and empty texts are scored as texts without words. Labels without an id are left
    out, contradicting ones count as bad. A target without five labels of each kind cannot be learned
    and fails no document; without both targets scores are NULL. Repeated rows are scored alike; further
    columns are ignored.
    """
    views, goals = sample_slots(docs, labels, most_labelled, most_unlabelled)
    rows = docs.select(F.col("doc_id").cast("long"), "text", "lang", "source")
    learnable = [min((goal == 1).sum(), (goal == 0).sum()) >= 5 for goal in goals]
    if not any(learnable):
        empty = [F.lit(None).cast("double").alias(c) for c in ("score", "text_score", "page_score")]
        return rows.select("doc_id", *empty, F.lit(True).alias("kept"))
    passing = Linear()
    passing.bias = 30.0
    (words, page), joint = co_train(views, goals[0]) if learnable[0] else ([passing, passing], np.array([0.0, 0.5, 0.5]))
    clean = toxic_words(*views[0], goals[1]) if learnable[1] else passing
    bias = complex(words.bias, clean.bias)
    word_weights = docs.sparkSession.sparkContext.broadcast((words.weights + 1j * clean.weights).astype(np.complex64))
    page_weights = docs.sparkSession.sparkContext.broadcast(page.weights.astype(np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, of_page = word_weights.value, page_weights.value
        known = WordWeights(weights)
        for batch in slices(batches):
            margins, unharmful = np.empty((2, batch.num_rows)), np.empty(batch.num_rows)
            for i, row in enumerate(batch.to_pylist()):
                text = row["text"] or ""
                raw = text.encode()
                found = raw.split()
                distinct = distinct_words(raw)
                style = weights[style_slots(raw, found, len(distinct))].sum()
                both = sum(map(known.__getitem__, distinct)) + style + bias
                margins[0, i], unharmful[i] = both.real, both.imag
                margins[1, i] = of_page[page_slots(row["lang"], row["source"], text)].sum() + page.bias
            chances = chance(np.array([joint[0] + joint[1:] @ margins, *margins]))
            chances[:2] = np.minimum(chances[:2], chance(unharmful))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, chances), pa.array(chances[0] >= THRESHOLD)],
                ["doc_id", "score", "text_score", "page_score", "kept"],
            )

    return rows.mapInArrow(score, "doc_id long, score double, text_score double, page_score double, kept boolean")


def corpus_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score and verdict for all documents, learned from the ``labels`` table."""
    return classify(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
