"""Toxic-text scores from a small convolutional network.

Words are hashed into two embedding tables, filters of several widths slide over
the whole text, and the strongest answer of each filter decides.  Spark tasks
train the network on all labelled texts, each on its own part, and their results
are averaged; scoring runs inside Spark tasks too.  The decision threshold is
calibrated separately for each language, which is guessed from the text's own
function words.
"""

from __future__ import annotations

import copy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from larder.llm.scratch import Scratch
from larder.llm.textbytes import LOWER, text_blocks, word_names, word_spans
from larder.operators.joins import broadcast_if_small

BUCKETS = 1 << 17
"""Rows of each of the two embedding tables; row 0 stands for "no word"."""
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
PART_TEXTS = 5000
"""Texts from which one part of the training learns at least, where there are as many."""
MOST_SHARED_LABELS = 1_000_000
"""Most labels that travel to every task (about 50 MB); more are joined by a shuffle."""
CLEAN_WEIGHT = 3
UNITS = 1 << 20
"""Trained numbers are averaged in whole units of 1 / UNITS."""
VALUE_STEPS = 256

NOT_WORD = np.ones(256, bool)
NOT_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False

FUNCTION_WORDS = {
    "en": "the of and to in is was that for are with this",
    "de": "der die das und ist nicht ein eine zu den mit sich",
    "fr": "le la les des et un une est dans pour que vous",
    "es": "el los las y una por con del se es como para",
}


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket pairs of all words, and per text the number of its first word."""
    pairs, counts = [np.zeros((0, 2), np.int32)], [np.zeros(1, np.int64)]
    for _, _, data, at in text_blocks(texts):
        data = LOWER[data]
        first, last, of_text = word_spans(data, at, NOT_WORD)
        names = word_names(data, first, last)
        pair = np.stack([names % np.uint64(BUCKETS - 1), (names >> np.uint64(32)) % np.uint64(BUCKETS - 1)], 1)
        pairs.append(pair.astype(np.int32) + 1)
        counts.append(np.diff(of_text))
    return np.concatenate(pairs), np.cumsum(np.concatenate(counts))


@dataclass
class Model:
    tables: np.ndarray  # 2 x BUCKETS x DIMENSIONS
    filters: dict[int, np.ndarray]  # width -> width x DIMENSIONS x FILTERS
    bias: np.ndarray  # one for each filter of each width
    weights: np.ndarray
    offset: float
    languages: dict[str, np.ndarray]
    thresholds: dict[str, float]

    def answers(self, pairs: np.ndarray, left: np.ndarray) -> np.ndarray:
        """Filter answers at every word; ``left`` is how many words follow it in its text."""
        vectors = self.tables[0][pairs[:, 0]] + self.tables[1][pairs[:, 1]]
        out = np.empty((len(pairs), len(WIDTHS) * FILTERS), np.float32)
        for n, width in enumerate(WIDTHS):
            part = vectors @ self.filters[width][0]
            for k in range(1, width):
                part[:-k] += (vectors[k:] * (left[:-k] >= k)[:, None]) @ self.filters[width][k]
            out[:, n * FILTERS : (n + 1) * FILTERS] = part
        return out + self.bias

    def logits(self, pairs: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """One value for each text; a text without words has the value of silent filters."""
        pooled = np.zeros((len(begins) - 1, len(self.weights)), np.float32)
        full = np.flatnonzero(np.diff(begins))
        if len(full):
            left = np.repeat(begins[1:], np.diff(begins)) - np.arange(begins[-1]) - 1
            answers = self.answers(pairs, left)
            pooled[full] = np.maximum(np.maximum.reduceat(answers, begins[full], axis=0), 0)
        return pooled @ self.weights + self.offset

    def guess_language(self, pairs: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """The language with the most function words in each text, by its position in FUNCTION_WORDS."""
        votes = []
        for words in self.languages.values():
            hits = np.concatenate([[0], np.cumsum(np.isin(pairs[:, 0], words))])
            votes.append(hits[begins[1:]] - hits[begins[:-1]])
        return np.argmax(votes, axis=0)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Between 0 and 1; 0.5 is the text's language's threshold."""
        out = [np.zeros(0)]
        for first, end, _, _ in text_blocks(texts):
            pairs, begins = word_buckets(texts[first:end])
            shift = np.array([self.thresholds[k] for k in self.languages])
            value = self.logits(pairs, begins) - shift[self.guess_language(pairs, begins)]
            out.append(1 / (1 + np.exp(-np.clip(value.astype(np.float64), -30, 30))))
        return np.concatenate(out)


def new_model(seed: int = 7) -> tuple[Model, np.ndarray]:
    """A model that scores every text below 0.5, and the direction in which its word vectors will begin."""
    rng = np.random.default_rng(seed)
    languages = {k: word_buckets(pa.array([v]))[0][:, 0] for k, v in FUNCTION_WORDS.items()}
    model = Model(
        np.zeros((2, BUCKETS, DIMENSIONS), np.float32),
        {w: rng.normal(0, 0.5, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS},
        np.zeros(len(WIDTHS) * FILTERS, np.float32),
        rng.normal(0, 0.5, len(WIDTHS) * FILTERS).astype(np.float32),
        -1.0, languages, dict.fromkeys(languages, 0.0))
    direction = rng.normal(0, 1, DIMENSIONS)
    return model, direction / np.linalg.norm(direction)


def get_vectors(model: Model) -> np.ndarray:
    """All trained numbers in rows of DIMENSIONS, word vectors first."""
    parts = [model.tables, *model.filters.values(), model.bias, model.weights, np.full(DIMENSIONS, model.offset)]
    return np.concatenate([np.asarray(p, np.float32).reshape(-1, DIMENSIONS) for p in parts])


def set_vectors(model: Model, vectors: np.ndarray) -> None:
    """The reverse of ``get_vectors``."""
    at = 0
    for part in (model.tables, *model.filters.values(), model.bias, model.weights):
        rows = part.size // DIMENSIONS
        part[...] = vectors[at : at + rows].reshape(part.shape)
        at += rows
    model.offset = float(vectors[at, 0])


class Trainer:
    """Fits a model to one block of texts after another, in place."""

    def __init__(self, model: Model, seed: int = 7, epochs: int = 2, rate: float = 0.02):
        self.model, self.rng, self.epochs, self.rate = model, np.random.default_rng(seed), epochs, rate
        self.squares = {"tables": np.full_like(model.tables, 1e-3), "bias": np.full_like(model.bias, 1e-3),
                        "weights": np.full_like(model.weights, 1e-3), **{w: np.full_like(f, 1e-3) for w, f in model.filters.items()}}

    def step(self, key, parameter: np.ndarray, slope: np.ndarray) -> None:
        self.squares[key] += slope * slope
        parameter -= self.rate * slope / np.sqrt(self.squares[key])

    def fit(self, texts: pa.Array, toxic: np.ndarray) -> None:
        pairs, begins = word_buckets(texts)
        for _ in range(self.epochs):
            for row in self.rng.permutation(len(toxic)):
                if begins[row] < begins[row + 1]:
                    self.learn(pairs[begins[row] : begins[row + 1]], float(toxic[row]))

    def learn(self, words: np.ndarray, toxic: float) -> None:
        """One text's step; only the words under each filter's strongest answer take part."""
        model = self.model
        answers = model.answers(words, np.arange(len(words))[::-1])
        best = answers.argmax(0)
        top = np.maximum(answers.max(0), 0)
        error = 1 / (1 + np.exp(-float(np.clip(top @ model.weights + model.offset, -30, 30)))) - toxic
        if abs(error) < 0.02:
            return
        slope = error * model.weights * (top > 0)
        self.step("weights", model.weights, error * top)
        self.step("bias", model.bias, slope)
        model.offset -= 0.1 * self.rate * error
        for n, width in enumerate(WIDTHS):
            change = np.zeros_like(model.filters[width])
            for f in range(FILTERS):
                j = n * FILTERS + f
                if not slope[j]:
                    continue
                for k, word in enumerate(words[best[j] : best[j] + width]):
                    change[k, :, f] = slope[j] * (model.tables[0][word[0]] + model.tables[1][word[1]])
                    back = slope[j] * model.filters[width][k, :, f]
                    for t in (0, 1):
                        square = self.squares["tables"][t][word[t]]
                        square += back * back
                        model.tables[t][word[t]] -= self.rate * back / np.sqrt(square)
            self.step(width, model.filters[width], change)


def log_odds(texts: DataFrame, n_clean: int, n_toxic: int) -> np.ndarray:
    """For every bucket of both tables: how much likelier toxic texts hold it, smoothed; 0 if no text does."""

    def count(batches):
        found = np.zeros((2, 2 * BUCKETS), np.int64)
        for batch in batches:
            labels = batch["toxic"].to_numpy()
            for first, end, _, _ in text_blocks(batch["text"]):
                pairs, begins = word_buckets(batch["text"][first:end])
                of_text, toxic = np.repeat(np.arange(end - first), np.diff(begins)), labels[first:end]
                for t in (0, 1):
                    seen = np.unique(of_text * BUCKETS + pairs[:, t])
                    for k in (0, 1):
                        found[k, t * BUCKETS : (t + 1) * BUCKETS] += np.bincount(seen[toxic[seen // BUCKETS] == k] % BUCKETS, minlength=BUCKETS)
        rows = np.flatnonzero(found.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(rows.astype(np.int32)), *map(pa.array, found[:, rows])], names=["bucket", "clean", "toxic"])

    counts = texts.mapInArrow(count, "bucket int, clean long, toxic long").groupBy("bucket")
    # One row for each bucket at most.
    table = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    clean, bad = (table[k].to_numpy() for k in ("clean", "toxic"))
    out = np.zeros(2 * BUCKETS)
    out[table["bucket"].to_numpy()] = np.log((bad + 1) / (n_toxic + 2)) - np.log((clean + 1) / (n_clean + 2))
    return out.reshape(2, BUCKETS)


def train(model: Model, texts: DataFrame, parts: int) -> None:
    """Fit the model to all texts, in at most ``parts`` parts at once.

    Every part begins with the same model and learns from its own texts.  Then
    each vector is averaged over the parts that changed it, by their numbers of
    texts.  Sums of whole numbers don't depend on the order of the parts.
    """
    shared = texts.sparkSession.sparkContext.broadcast(vars(model))
    columns = [f"v{i}" for i in range(DIMENSIONS)]

    def learn(batches):
        own = Model(**{k: copy.deepcopy(v) for k, v in shared.value.items()})
        before, trainer, n = get_vectors(own), Trainer(own), 0
        for batch in batches:
            for first, end, _, _ in text_blocks(batch["text"]):
                trainer.fit(batch["text"][first:end], batch["toxic"].to_numpy()[first:end])
                n += end - first
        after = get_vectors(own)
        rows = np.flatnonzero((after != before).any(1))
        values = np.rint(np.clip(after[rows], -1000, 1000) * UNITS).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(rows.astype(np.int32)), pa.array(np.full(len(rows), n)), *map(pa.array, values.T)],
                                         names=["row", "texts", *columns])

    learnt = texts.coalesce(parts).mapInArrow(learn, "row int, texts long, " + ", ".join(f"{c} int" for c in columns))
    means = [(F.sum(F.col(c) * F.col("texts")) / F.sum("texts") / UNITS).cast("float").alias(c) for c in columns]
    # One row for each vector of the model at most.
    table = learnt.groupBy("row").agg(*means).toArrow()
    vectors = get_vectors(model)
    vectors[table["row"].to_numpy()] = np.stack([table[c].to_numpy() for c in columns], 1)
    set_vectors(model, vectors)


def calibrate(model: Model, texts: DataFrame) -> None:
    """Set each language's threshold where errors weigh least; languages with few texts take the common one.

    Rejecting a clean text weighs ``CLEAN_WEIGHT`` times as much as passing a toxic
    one.  All texts count, by their value in steps of 1 / ``VALUE_STEPS``.
    """
    shared = texts.sparkSession.sparkContext.broadcast(vars(model))

    def values(batches):
        network = Model(**shared.value)
        for batch in batches:
            for first, end, _, _ in text_blocks(batch["text"]):
                pairs, begins = word_buckets(batch["text"][first:end])
                steps = np.rint(np.clip(network.logits(pairs, begins), -30, 30) * VALUE_STEPS).astype(np.int32)
                language = network.guess_language(pairs, begins).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(language), pa.array(steps), batch["toxic"][first:end]], names=["language", "step", "toxic"])

    found = texts.mapInArrow(values, "language int, step int, toxic int").groupBy("language", "step")
    table = found.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).toArrow().sort_by("step")
    language, step, toxic, clean = (table[k].to_numpy() for k in ("language", "step", "toxic", "clean"))

    def best(of: np.ndarray) -> float:
        v, t, c = step[of] / VALUE_STEPS, toxic[of], clean[of]
        # Texts of one value pass or fail together.
        ends = np.flatnonzero(np.append(np.diff(v) > 0, True))
        missed = np.concatenate([[0], np.cumsum(t)[ends]]) / max(1, t.sum())
        rejected = 1 - np.concatenate([[0], np.cumsum(c)[ends]]) / max(1, c.sum())
        wrong = missed + CLEAN_WEIGHT * rejected
        least = np.flatnonzero(wrong == wrong.min())
        edges = np.concatenate([v[:1] - 1, v[ends], v[-1:] + 1])
        return float((edges[least[0]] + edges[least[-1] + 1]) / 2)

    everywhere = best(np.arange(len(step))) if toxic.sum() and clean.sum() else 0.0
    for n, name in enumerate(model.languages):
        own = np.flatnonzero(language == n)
        model.thresholds[name] = best(own) if min(toxic[own].sum(), clean[own].sum()) >= 20 else everywhere


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents whose labels are never learnt."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit_model(documents: DataFrame, labels: DataFrame) -> Model:
    """Train on every labelled document that is not held out.

    A fifth of them, chosen by hashed id, only calibrates the thresholds.  Word
    vectors begin as long as the word's log-odds of standing in a toxic text;
    words that training never saw have none and say nothing.  Without texts of
    both labels the model scores every text below 0.5.  Rows without id or label
    are not used.
    """
    usable = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    usable = usable.where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    usable = broadcast_if_small(usable, usable.count(), MOST_SHARED_LABELS)
    scratch = Scratch(documents.sparkSession)
    kept_back = (F.xxhash64("doc_id") % 5 == 0).alias("kept_back")
    labelled = scratch.write(documents.select("doc_id", "text").join(usable, "doc_id").select("text", "toxic", kept_back))
    n = {r["toxic"]: r["count"] for r in labelled.where("not kept_back").groupBy("toxic").count().collect()}
    model, direction = new_model()
    if len(n) == 2:
        texts = labelled.where("not kept_back").select("text", "toxic")
        model.tables += (log_odds(texts, n[0], n[1])[:, :, None] * direction).astype(np.float32) / 4
        train(model, texts, -(-sum(n.values()) // PART_TEXTS))
        calibrate(model, labelled.where("kept_back").select("text", "toxic"))
    scratch.drop(labelled)
    return model


def score_toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """The documents with ``toxic_score`` (0 to 1) and ``toxic_predicted`` (score of 0.5 or more).

    Null and empty texts are scored like texts without any known word.  Other
    columns stay; columns of those two names are replaced.
    """
    # 8 MB of arrays, whatever the input; the class itself travels with the function.
    shared = documents.sparkSession.sparkContext.broadcast(vars(model))
    kept = documents.drop("toxic_score", "toxic_predicted")
    schema = kept.withColumns({"toxic_score": F.lit(0.0), "toxic_predicted": F.lit(0)}).schema

    def score(batches):
        network = Model(**shared.value)
        for batch in batches:
            scores = network.scores(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                names=[*batch.schema.names, "toxic_score", "toxic_predicted"])

    return kept.mapInArrow(score, schema)
