"""The language of documents by a small bidirectional recurrent network over bytes.

Two gated recurrent units read the UTF-8 bytes of a text, one forwards and one
backwards. At every position both states together give a probability for each
language, and a document's languages are the means over its positions. The
network is trained in numpy by backpropagation through time on short windows
from a bounded sample of labelled documents, and applied to whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIDDEN = 8
#: Bytes in a window, for training and prediction alike.
WINDOW = 96
#: Windows that pass through the network together.
BATCH = 2048

#: Bounds on what training sees: documents of a language, and characters of a document.
SAMPLE_DOCS = 400
SAMPLE_CHARS = 1500
MAX_LANGUAGES = 500
STEPS = 400
UNKNOWN = "und"


@dataclass
class GatedUnit:
    """One direction: gate inputs for each byte, and gate weights for the state (update, reset, candidate).

    Arrays have a column for each window, so that gates are contiguous.
    """

    of_byte: np.ndarray  # 3h x 256
    of_state: np.ndarray  # 3h x h

    @staticmethod
    def new(rng: np.random.Generator, hidden: int) -> GatedUnit:
        scale = hidden**-0.5
        return GatedUnit(
            rng.normal(0, 0.3, (3 * hidden, 256)).astype("f4"), rng.uniform(-scale, scale, (3 * hidden, hidden)).astype("f4")
        )

    def step(self, state: np.ndarray, column: np.ndarray) -> tuple[np.ndarray, ...]:
        h = len(state)
        x, s = np.take(self.of_byte, column, axis=1), self.of_state @ state
        gates = x[: 2 * h]
        gates += s[: 2 * h]
        _squash(gates)
        gates += 1
        gates *= 0.5
        keep, reset = gates[:h], gates[h:]
        candidate = reset * s[2 * h :]
        candidate += x[2 * h :]
        _squash(candidate)
        after = state - candidate
        after *= keep
        after += candidate
        return after, keep, reset, candidate, s[2 * h :]

    def gradients(self, windows: np.ndarray, trace: list, above: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of both weights; ``trace`` and ``above`` (of each state) in the order of reading."""
        hidden = self.of_state.shape[1]
        for_state = np.zeros_like(self.of_state)
        inputs = np.empty((3 * hidden, len(trace), len(windows)), "f4")
        flow = np.zeros((hidden, len(windows)), "f4")
        for t in range(len(trace) - 1, -1, -1):
            before, keep, reset, candidate, recalled = trace[t]
            flow = flow + above[t]
            d_candidate = flow * (1 - keep) * (1 - np.abs(candidate)) ** 2
            d_keep = flow * (before - candidate) * 2 * np.minimum(keep, 1 - keep) ** 2
            d_reset = d_candidate * recalled * 2 * np.minimum(reset, 1 - reset) ** 2
            inputs[:, t] = np.concatenate([d_keep, d_reset, d_candidate])
            through = np.concatenate([d_keep, d_reset, d_candidate * reset])
            for_state += through @ before.T
            flow = flow * keep + self.of_state.T @ through
        read = np.ascontiguousarray(windows.T).ravel()
        for_byte = np.stack([np.bincount(read, row.ravel(), 256) for row in inputs])
        return for_byte.astype("f4"), for_state


@dataclass
class LanguageModel:
    languages: list[str]
    forward: GatedUnit
    backward: GatedUnit
    output: np.ndarray  # languages x (2h + 1)

    @staticmethod
    def train(texts: list[str], labels: list[str], steps: int = STEPS, seed: int = 0) -> LanguageModel:
        """Fit the network to windows of the texts, each language as often as any other."""
        rng = np.random.default_rng(seed)
        languages = sorted(set(labels))
        contents = [np.frombuffer(t.encode(), "u1") for t in texts]
        by_language = [[c for c, label in zip(contents, labels) if label == x and len(c)] for x in languages]
        model = LanguageModel(
            languages, GatedUnit.new(rng, HIDDEN), GatedUnit.new(rng, HIDDEN),
            rng.normal(0, 0.1, (len(languages), 2 * HIDDEN + 1)).astype("f4"),
        )
        weights = [model.forward.of_byte, model.forward.of_state, model.backward.of_byte, model.backward.of_state, model.output]
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        present = [k for k, own in enumerate(by_language) if own]
        for step in range(1, steps + 1 if present else 1):
            wanted = rng.choice(present, 128)
            windows = np.stack([_random_window(rng, by_language[k]) for k in wanted])
            rate = 0.02 * (1 - step / (steps + 1))
            for w, mean, square, slope in zip(weights, means, squares, model._gradients(windows, wanted)):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
        return model

    def _gradients(self, windows: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
        n, length = windows.shape
        traces, states = [], []
        for unit, order in ((self.forward, windows), (self.backward, windows[:, ::-1])):
            state, trace, reached = np.zeros((HIDDEN, n), "f4"), [], []
            for t in range(length):
                after, *inner = unit.step(state, order[:, t])
                trace.append((state, *inner))
                reached.append(state := after)
            traces.append(trace)
            states.append(np.stack(reached))
        both = np.concatenate([states[0], states[1][::-1], np.ones((length, 1, n), "f4")], axis=1)
        error = _softmax(self.output @ both)
        error[:, wanted, np.arange(n)] -= 1
        error /= n * length
        for_output = (error @ both.transpose(0, 2, 1)).sum(axis=0)
        above = self.output.T @ error
        ahead = self.forward.gradients(windows, traces[0], above[:, :HIDDEN])
        back = self.backward.gradients(windows[:, ::-1], traces[1], above[::-1, HIDDEN : 2 * HIDDEN])
        return [*ahead, *back, for_output]

    def position_sums(self, windows: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Per window, the language probabilities summed over its positions from ``first`` to before ``last``.

        Bytes from ``last`` on are padding.
        """
        n, length = windows.shape
        columns = np.ascontiguousarray(windows.T)
        both = np.ones((length, 2 * HIDDEN + 1, n), "f4")
        state = np.zeros((HIDDEN, n), "f4")
        for t in range(length):
            both[t, :HIDDEN] = state = self.forward.step(state, columns[t])[0]
        sums = np.zeros((len(self.languages), n), "f4")
        state = np.zeros((HIDDEN, n), "f4")
        shortest, latest = last.min(), first.max()
        for t in range(length - 1, -1, -1):
            state = self.backward.step(state, columns[t])[0]
            if t >= shortest:
                state[:, last <= t] = 0
            both[t, HIDDEN:-1] = state
            p = _softmax(self.output @ both[t])
            if t >= shortest or t < latest:
                p[:, (last <= t) | (first > t)] = 0
            sums += p
        return sums.T

    def predict(self, texts: list[str]) -> np.ndarray:
        """Mean probabilities of the languages over all positions of each text; zeros for an empty one."""
        totals = np.zeros((len(texts), len(self.languages)))
        windows = np.zeros((BATCH, WINDOW), "u1")
        owner, first, last = np.zeros(BATCH, int), np.zeros(BATCH, int), np.zeros(BATCH, int)
        used = 0

        def flush() -> None:
            if used:
                np.add.at(totals, owner[:used], self.position_sums(windows[:used], first[:used], last[:used]))

        for i, text in enumerate(texts):
            content = np.frombuffer(text.encode(), "u1")
            for start in range(0, len(content), WINDOW):
                begin = max(0, min(start, len(content) - WINDOW))  # the last window is full, too, and overlaps
                part = content[begin : begin + WINDOW]
                windows[used, : len(part)] = part
                windows[used, len(part) :] = 0
                owner[used], first[used], last[used] = i, start - begin, len(part)
                used += 1
                if used == BATCH:
                    flush()
                    used = 0
        flush()
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)


def _random_window(rng: np.random.Generator, contents: list[np.ndarray]) -> np.ndarray:
    """A window of a random text; short texts are repeated to fill it."""
    content = contents[rng.integers(len(contents))]
    start = rng.integers(max(1, len(content) - WINDOW + 1))
    return np.resize(content[start : start + WINDOW], WINDOW)


def _squash(x: np.ndarray) -> None:
    """x / (1 + |x|) in place: shaped like the hyperbolic tangent, at a fraction of its time."""
    x /= np.abs(x) + 1


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Probabilities over the last axis but one."""
    p = np.exp(logits - logits.max(axis=-2, keepdims=True))
    p /= p.sum(axis=-2, keepdims=True)
    return p


def train_on_sample(labelled: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "lang") -> LanguageModel | None:
    """A model of the labels in ``labelled``; None if no row has a text and a label.

    About ``SAMPLE_DOCS`` documents of each language are chosen by a hash of
    their id, and a passage of up to ``SAMPLE_CHARS`` characters of each.
    """
    usable = labelled.where(F.col(label).isNotNull() & (F.length(text) > 0))
    counts = {r[0]: r[1] for r in usable.groupBy(label).count().orderBy(F.desc("count"), label).limit(MAX_LANGUAGES).collect()}
    if not counts:
        return None
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(7), F.col(id_column)), 11) / F.lit(float(1 << 53))
    rates = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, min(1.0, SAMPLE_DOCS / n))])
    place = F.floor(F.pmod(F.hash(id_column), F.lit(1000)) / 1000 * F.greatest(F.length(text) - SAMPLE_CHARS, F.lit(0)))
    passage = F.substring(F.col(text), (place + 1).cast("int"), F.lit(SAMPLE_CHARS))
    chosen = usable.where(draw < rates[F.col(label)]).select(passage.alias("passage"), F.col(label).alias("label"))
    rows = sorted(chosen.limit(2 * SAMPLE_DOCS * len(counts)).collect())
    return LanguageModel.train([r[0] for r in rows], [r[1] for r in rows]) if rows else None


def predictions(model: LanguageModel | None, text: Column) -> Column:
    """Struct of the most likely language and its probability; ``und`` and 0 for a text without letters."""

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t if t and any(map(str.isalpha, t)) else "" for t in batch]
            if model is None:
                yield pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0})
                continue
            p = model.predict(texts)
            best = p.argmax(axis=1)
            yield pd.DataFrame(
                {
                    "lang_pred": [model.languages[k] if t else UNKNOWN for k, t in zip(best, texts)],
                    "score": np.clip(p[np.arange(len(texts)), best], 0, 1),
                }
            )

    return predicted(text)


def identify(docs: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "lang") -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` of every document.

    Documents whose id has a CRC-32 of remainder 2 by 4 are held out of
    training, so their labels measure the model. Repeated rows are predicted
    one by one.
    """
    held_out = F.crc32(F.col(id_column).cast("string")) % 4 == 2
    model = train_on_sample(docs.where(~held_out), id_column, text, label)
    found = docs.select(F.col(id_column), held_out.alias("held_out"), predictions(model, F.col(text)).alias("p"))
    return found.select(id_column, "held_out", "p.*")
