"""Score texts for toxicity with a bidirectional gated recurrent network.

A text is read in overlapping windows of words.  A word enters the network
twice: as itself, and through its character n-grams, so that unknown forms of a
known stem still count.  Both inputs say how strongly the word, or its strongest
n-grams, point to toxic texts among the labelled ones.  Two gated recurrent
layers read a window from either end, attention weighs their states, and a
logistic output gives the window's score.  A text scores as its worst window.

Word evidence counts distinct neighbourhoods, not occurrences, so a passage that
was copied many times counts once.  Training is plain numpy on a bounded sample.

Defined results: null, empty and wordless texts get the score of an empty
window; without labels of both kinds every text scores 0.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from wattline.llm.batches import kept_where, with_text_columns
from wattline.sources.tables import read_table

WINDOW = 24
STRIDE = 12
HIDDEN = 8
GRAM_SIZES = (3, 4, 5)
INPUTS = 2 + len(GRAM_SIZES)  # word, n-grams by size, whether there is a word at all

#: The network learns from at most so many labelled texts of each kind, chosen by a hash of their id, and from so
#: many characters of each: of longer texts it reads evenly spaced passages.
SAMPLE_TEXTS = 2500
SAMPLE_CHARS = 20_000
PASSAGES = 5

#: Updates of the network; its training windows are chosen anew a few times on the way.
STEPS = 600
CHOICES = 4
BATCH = 64
RATE = 0.02
THRESHOLD = 0.7

#: Evidence of a word or n-gram counts from so many neighbourhoods and so many standard deviations on.
LEAST_SEEN = 4
LEAST_STRENGTH = 3.0

#: Distinct words remembered by a Python worker before it starts anew.
REMEMBERED = 100_000

#: Positions in the table of inputs: of no word, and of a word without evidence.
EMPTY, PLAIN = 0, 1

WORD = re.compile(r"[^\W\d_]+")

RESULT = StructType([StructField("score", DoubleType()), StructField("worst_word", LongType())])


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def word_grams(word: str, size: int) -> Iterable[str]:
    """Character n-grams of a word with its start marked."""
    marked = "^" + word
    return (marked[i : i + size] for i in range(len(marked) - size + 1))


# ------------------------------------------------------------------- word inputs


def evidence(toxic: Counter, clean: Counter) -> dict[str, float]:
    """Log odds of toxic against clean in standard deviations, from 0 to 1; weak evidence is left out."""
    n, m = toxic.total() + 1, clean.total() + 1
    found = {}
    for unit, k in toxic.items():
        odds = np.log((k + 0.5) / n) - np.log((clean[unit] + 0.5) / m)
        strength = odds / np.sqrt(1 / (k + 0.5) + 1 / (clean[unit] + 0.5))
        if k >= LEAST_SEEN and strength > LEAST_STRENGTH:
            found[unit] = min(1.0, strength / 5)
    return found


class WordInputs(dict):
    """Position of a word's inputs in a table without repeats; words without evidence are at PLAIN."""

    def __init__(self, tables: list[dict[str, float]]):
        super().__init__()
        self.of_word, *of_grams = tables
        self.grams = ahocorasick.Automaton()
        for column, known in enumerate(of_grams, start=2):
            for gram, strength in known.items():
                self.grams.add_word(gram, (column, strength))
        self.grams.make_automaton()
        self.rows: dict[tuple[float, ...], int] = {(0.0,) * INPUTS: EMPTY, (1.0,) + (0.0,) * (INPUTS - 1): PLAIN}

    def __missing__(self, word: str) -> int:
        row = [1.0, self.of_word.get(word, 0.0)] + [0.0] * len(GRAM_SIZES)
        if self.grams:
            for _, (column, strength) in self.grams.iter("^" + word):
                row[column] = max(row[column], strength)
        self[word] = place = self.rows.setdefault(tuple(row), len(self.rows))
        return place

    def table(self) -> np.ndarray:
        return np.array(list(self.rows), np.float32)


def learn_evidence(texts: list[list[str]], labels: np.ndarray) -> list[dict[str, float]]:
    """Evidence of words and of character n-grams, each counted once per left neighbour and word."""
    pairs = [set(), set()]
    for own, label in zip(texts, labels):
        pairs[int(label)].update(zip(["", *own], own))
    by_word = [Counter(w for _, w in p) for p in pairs]
    tables = [evidence(by_word[1], by_word[0])]
    for size in GRAM_SIZES:
        grams = [Counter(), Counter()]
        for total, counts in zip(grams, by_word):
            for word, n in counts.items():
                for g in set(word_grams(word, size)):
                    total[g] += n
        tables.append(evidence(grams[1], grams[0]))
    return tables


def windows(places: np.ndarray) -> np.ndarray:
    """Overlapping windows over a text's words; EMPTY fills what the last one lacks."""
    count = max(1, -(-(len(places) - WINDOW) // STRIDE) + 1)
    padded = np.full((count - 1) * STRIDE + WINDOW, EMPTY, np.int32)
    padded[: len(places)] = places
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE]


# ----------------------------------------------------------------------- network


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class Network:
    """Two gated recurrent layers, attention over their states, logistic output."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fresh(cls, seed: int = 0) -> Network:
        rnd = np.random.default_rng(seed)
        shapes = {"attend": (2 * HIDDEN,), "out": (2 * HIDDEN,), "bias": (1,)}
        for side in "fb":
            shapes |= {f"in_{side}": (INPUTS, 3 * HIDDEN), f"own_{side}": (HIDDEN, 3 * HIDDEN), f"bias_{side}": (3 * HIDDEN,)}
        return cls({k: (rnd.normal(size=s) * 0.3 if "bias" not in k else np.zeros(s)).astype(np.float32) for k, s in shapes.items()})

    def layer(self, x: np.ndarray, side: str, trace: list | None = None) -> np.ndarray:
        """States of one layer over inputs of shape (words, windows, INPUTS)."""
        w = self.weights
        own_gates, own_new = np.split(w[f"own_{side}"], [2 * HIDDEN], axis=1)
        given = x @ w[f"in_{side}"] + w[f"bias_{side}"]
        state = np.zeros((x.shape[1], HIDDEN), np.float32)
        states = np.empty((len(x), x.shape[1], HIDDEN), np.float32)
        for t in range(len(x)) if side == "f" else range(len(x) - 1, -1, -1):
            gates = sigmoid(given[t, :, : 2 * HIDDEN] + state @ own_gates)
            keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(given[t, :, 2 * HIDDEN :] + (reset * state) @ own_new)
            if trace is not None:
                trace.append((t, state, keep, reset, new))
            state = keep * state + (1 - keep) * new
            states[t] = state
        return states

    def attention(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        focus = states @ self.weights["attend"]
        focus = np.exp(focus - focus.max(axis=0))
        focus /= focus.sum(axis=0)
        return focus, np.einsum("tb,tbh->bh", focus, states)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Toxicity of each window."""
        states = np.concatenate([self.layer(x, "f"), self.layer(x, "b")], axis=2)
        return sigmoid(self.attention(states)[1] @ self.weights["out"] + self.weights["bias"])

    def gradients(self, x: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy, by backpropagation through time."""
        w, grads = self.weights, {}
        traces: dict[str, list] = {"f": [], "b": []}
        states = np.concatenate([self.layer(x, s, traces[s]) for s in "fb"], axis=2)
        focus, pooled = self.attention(states)
        error = (sigmoid(pooled @ w["out"] + w["bias"]) - labels) / len(labels)
        grads["out"], grads["bias"] = pooled.T @ error, error.sum(keepdims=True)
        d_pooled = error[:, None] * w["out"]
        d_focus = np.einsum("bh,tbh->tb", d_pooled, states)
        d_focus = focus * (d_focus - (focus * d_focus).sum(axis=0))
        grads["attend"] = np.einsum("tb,tbh->h", d_focus, states)
        d_states = focus[:, :, None] * d_pooled + d_focus[:, :, None] * w["attend"]
        for side, part in (("f", d_states[:, :, :HIDDEN]), ("b", d_states[:, :, HIDDEN:])):
            own = w[f"own_{side}"]
            d_own, d_given = np.zeros_like(own), np.zeros((len(x), x.shape[1], 3 * HIDDEN), np.float32)
            carried = np.zeros_like(part[0])
            for t, state, keep, reset, new in reversed(traces[side]):
                d = carried + part[t]
                d_new = d * (1 - keep) * (1 - new**2)
                d_reset_state = d_new @ own[:, 2 * HIDDEN :].T
                d_gates = np.concatenate(
                    [d * (state - new) * keep * (1 - keep), d_reset_state * state * reset * (1 - reset)], axis=1
                )
                carried = d * keep + d_reset_state * reset + d_gates @ own[:, : 2 * HIDDEN].T
                d_own[:, : 2 * HIDDEN] += state.T @ d_gates
                d_own[:, 2 * HIDDEN :] += (reset * state).T @ d_new
                d_given[t] = np.concatenate([d_gates, d_new], axis=1)
            grads[f"own_{side}"], grads[f"bias_{side}"] = d_own, d_given.sum(axis=(0, 1))
            grads[f"in_{side}"] = np.einsum("tbi,tbg->ig", x, d_given)
        return grads


@dataclass
class Model:
    tables: list[dict[str, float]]
    network: Network


def cut_windows(texts: list[list[str]], inputs: WordInputs) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts, as positions of inputs, and the number of windows of each text."""
    cut = [windows(np.fromiter(map(inputs.__getitem__, t), np.int32, len(t))) for t in texts]
    return np.concatenate(cut), np.array([len(c) for c in cut])


def score_windows(every: np.ndarray, inputs: WordInputs, network: Network) -> np.ndarray:
    """Score of each window; those without any evidence differ in length only and share 1 + WINDOW results."""
    table = inputs.table()
    plain = np.tril(np.full((WINDOW + 1, WINDOW), PLAIN), -1)  # no word, one word, two words, ...
    scores = network.score(table[plain.T])[(every != EMPTY).sum(axis=1)]
    telling = np.flatnonzero((every > PLAIN).any(axis=1))
    for k in range(0, len(telling), 4096):
        part = telling[k : k + 4096]
        scores[part] = network.score(table[every[part].T])
    return scores


def worst_windows(every: np.ndarray, sizes: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Position of each text's window of highest score, the first of equals."""
    firsts = np.cumsum(sizes) - sizes
    at = np.flatnonzero(scores == np.repeat(np.maximum.reduceat(scores, firsts), sizes))
    return at[np.searchsorted(at, firsts)]


def train(texts: list[str], labels: list[int], seed: int = 0) -> Model | None:
    """Fit the word evidence, then the network on the worst window of each text.

    The first windows are those with most evidence, the next ones those that the
    network itself scores highest.
    """
    if len(set(labels)) < 2:
        return None
    truth = np.array(labels, np.float32)
    split = [[*map(sys.intern, words(t))] for t in texts]  # one string for each distinct word
    tables = learn_evidence(split, truth)
    inputs, network = WordInputs(tables), Network.fresh(seed)
    every, sizes = cut_windows(split, inputs)
    table = inputs.table()
    scores = table[:, 1:].sum(axis=1)[every].sum(axis=1)
    rnd = np.random.default_rng(seed)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.weights.items()}
    for step in range(1, STEPS + 1):
        if step % (STEPS // CHOICES) == 1:
            chosen = table[every[worst_windows(every, sizes, scores)]]
        batch = rnd.integers(len(truth), size=BATCH)
        for name, g in network.gradients(chosen[batch].transpose(1, 0, 2), truth[batch]).items():
            first, second = moments[name]
            first += 0.1 * (g - first)
            second += 0.01 * (g * g - second)
            change = first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
            network.weights[name] -= (RATE * change).astype(np.float32)
        if step % (STEPS // CHOICES) == 0:
            scores = score_windows(every, inputs, network)
    return Model(tables, network)


def scorer(model: Model | None) -> Callable[[list[str | None]], list[np.ndarray]]:
    """The function that scores a list of whole texts."""
    inputs = WordInputs(model.tables) if model else None

    def score(texts: list[str | None]) -> list[np.ndarray]:
        if model is None:
            return [np.zeros(len(texts)), np.zeros(len(texts), np.int64)]
        if len(inputs) > REMEMBERED:
            inputs.clear()
        every, sizes = cut_windows([words(t) for t in texts], inputs)
        scores = score_windows(every, inputs, model.network)
        at = worst_windows(every, sizes, scores)
        return [scores[at], (at - np.cumsum(sizes) + sizes) * STRIDE]

    return score


# -------------------------------------------------------------------------- jobs


def held_out(doc_id: str = "doc_id") -> F.Column:
    """The third of the ids from which nothing is learnt."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def fit(docs: DataFrame, labels: DataFrame) -> Model | None:
    """Train on a bounded sample of the labels that are not held out, and the texts they belong to."""
    known = labels.where(~held_out()).select("doc_id", "toxic")
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    clean, toxic = (known.where(F.col("toxic") == k).orderBy(*by_hash).limit(SAMPLE_TEXTS) for k in (0, 1))
    chosen = F.broadcast(clean.unionByName(toxic))  # SAMPLE_TEXTS rows of each kind at most
    texts = docs.select("doc_id", "text").where(F.char_length("text") > 0)
    part = SAMPLE_CHARS // PASSAGES
    step = (F.char_length("text") - part) / (PASSAGES - 1)
    passages = [F.substring("text", F.floor(step * k).cast("int") + 1, F.lit(part)) for k in range(PASSAGES)]
    read = F.when(F.char_length("text") <= SAMPLE_CHARS, F.col("text")).otherwise(F.concat_ws("\n", *passages))
    sample = sorted(texts.join(chosen, "doc_id").select("doc_id", read.alias("text"), "toxic").collect())
    return train([r.text for r in sample], [r.toxic for r in sample])


def with_toxicity(docs: DataFrame, model: Model | None, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``score`` and ``worst_word``, the number of the first word of the worst window."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # evidence of SAMPLE_TEXTS texts of each kind at most
    return with_text_columns(docs, RESULT, lambda: scorer(shared.value), text, keep_text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model that learnt from the labels not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit(docs, read_table(spark, tables_dir, "labels"))
    scored = with_toxicity(docs.withColumn("held_out", held_out()), model, keep_text=False)
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", "held_out", "score", predicted, "worst_word")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score under the threshold, with their columns unchanged."""
    model = fit(docs, labels)
    return kept_where(docs, lambda d: with_toxicity(d, model), F.col("score") < THRESHOLD)
