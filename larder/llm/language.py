"""Language of texts by a small recurrent network over bytes.

Gated recurrent units read each stretch of a text forwards and backwards, and
every byte gets a probability for each language; a document's language is the
mean over all its bytes.  The network is trained here, with numpy, by
backpropagation through time on a bounded sample of labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
UNITS = 8
STRETCH = 128
# Stretches read side by side.
_ROWS = 2048
# Bound of the sample: documents per language, and characters from a random place in each.
PER_LANGUAGE = 300
PIECE = 512


@dataclass
class Network:
    """Weights for both directions; gate inputs are halved, so a gate is (1 + tanh) / 2."""

    languages: list[str]
    gate_in: np.ndarray  # direction * 256 + byte -> two gates
    new_in: np.ndarray  # direction * 256 + byte -> new state
    gate_on: np.ndarray  # state -> two gates
    new_on: np.ndarray  # state -> new state
    out: np.ndarray  # state -> languages
    bias: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], units: int = UNITS, seed: int = 0) -> Network:
        def some(*shape: int) -> np.ndarray:
            return np.random.default_rng([seed, *shape]).normal(0, 0.3, shape).astype(np.float32)

        return cls(languages, some(512, 2 * units), some(512, units), some(2, units, 2 * units), some(2, units, units),
                   some(2, units, len(languages)), np.zeros(len(languages), np.float32))

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.gate_in, self.new_in, self.gate_on, self.new_on, self.out, self.bias]

    def read(self, data: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Scores of each language for every byte; ``data`` is (steps, rows), the result (steps, rows, languages)."""
        steps, rows = data.shape
        units = self.new_on.shape[1]
        state = np.zeros((2, rows, units), np.float32)
        scores = np.zeros((steps, rows, len(self.languages)), np.float32)
        for t in range(steps):
            byte = np.stack((data[t], data[steps - 1 - t].astype(np.int64) + 256))
            gates = np.matmul(state, self.gate_on)
            gates += self.gate_in.take(byte, axis=0)
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            keep, use = gates[..., :units], gates[..., units:]
            carried = np.matmul(state, self.new_on)
            new = use * carried
            new += self.new_in.take(byte, axis=0)
            np.tanh(new, out=new)
            if trace is not None:
                trace.append((byte, state, gates, carried, new))
            state = state - new
            state *= keep
            state += new
            scores[t] += state[0] @ self.out[0]
            scores[steps - 1 - t] += state[1] @ self.out[1]
        scores += self.bias
        return scores

    def slopes(self, data: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean loss over all bytes and its slope for each weight, going back through all steps."""
        trace: list = []
        chance = softmax(self.read(data, trace))
        steps, rows = data.shape
        units = self.new_on.shape[1]
        loss = -float(np.log(chance[:, np.arange(rows), labels] + 1e-9).mean())
        error = chance
        error[:, np.arange(rows), labels] -= 1
        error /= steps * rows
        slopes = [np.zeros_like(w) for w in self.weights]
        gate_in, new_in, gate_on, new_on, out, bias = slopes
        bias += error.sum((0, 1))
        back = np.zeros((2, rows, units), np.float32)
        for t in reversed(range(steps)):
            byte, state, gates, carried, new = trace[t]
            keep, use = gates[..., :units], gates[..., units:]
            after = new + keep * (state - new)
            here = np.stack((error[t], error[steps - 1 - t]))
            out += np.matmul(after.transpose(0, 2, 1), here)
            back = back + np.matmul(here, self.out.transpose(0, 2, 1))
            d_new = back * (1 - keep) * (1 - new * new)
            d_gates = np.concatenate((back * (state - new), d_new * carried), -1) * (2 * gates * (1 - gates))
            d_carried = d_new * use
            np.add.at(gate_in, byte, d_gates)
            np.add.at(new_in, byte, d_new)
            gate_on += np.matmul(state.transpose(0, 2, 1), d_gates)
            new_on += np.matmul(state.transpose(0, 2, 1), d_carried)
            back = (back * keep + np.matmul(d_gates, self.gate_on.transpose(0, 2, 1))
                    + np.matmul(d_carried, self.new_on.transpose(0, 2, 1)))
        return loss, slopes

    def predict(self, texts: list[str]) -> np.ndarray:
        """Mean probability of each language over all bytes of each text (no bytes: zeros)."""
        raw = [t.encode() for t in texts]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        parts = -(-sizes // STRETCH)
        data = np.frombuffer(b"".join(r.ljust(n * STRETCH) for r, n in zip(raw, parts.tolist())), np.uint8)
        data = data.reshape(-1, STRETCH)
        owner = np.repeat(np.arange(len(raw)), parts)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
        length = np.minimum(sizes[owner] - place * STRETCH, STRETCH)
        total = np.zeros((len(raw), len(self.languages)))
        for at in range(0, len(data), _ROWS):
            some = slice(at, at + _ROWS)
            chance = softmax(self.read(np.ascontiguousarray(data[some].T)))
            chance *= (np.arange(STRETCH)[:, None] < length[some])[..., None]
            np.add.at(total, owner[some], chance.sum(0))
        return total / np.maximum(sizes, 1)[:, None]


def softmax(scores: np.ndarray) -> np.ndarray:
    scores -= scores.max(-1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(-1, keepdims=True)
    return scores


# How many times the wanted number of documents is ranked.
_SPARE = 20


def sample(docs: DataFrame, per_language: int = PER_LANGUAGE) -> list[tuple[str, str]]:
    """Up to ``per_language`` labelled pieces of text per language, chosen by a hash over all documents.

    Languages are counted first, and only the share of a language's documents
    is ranked that holds ``_SPARE`` times as many as needed, so the ranking does not
    grow with the corpus.  Tasks get one row per language, the driver ``per_language`` times the number of
    languages times ``PIECE`` characters.  Empty tables give no pieces; copies
    of a document with its id are drawn together.
    """
    draw = F.xxhash64("doc_id", F.lit("language"))
    start = F.pmod(draw, F.greatest(F.length("text") - PIECE, F.lit(1))) + 1
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "doc_id"))
    labelled = docs.where("length(text) > 0 AND lang IS NOT NULL")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("size"))
    near = draw / 2.0**64 + 0.5 <= F.lit(float(_SPARE * per_language)) / F.col("size")
    rows = (labelled.select("lang", "doc_id", "text").join(F.broadcast(sizes), "lang").where(near)
            .select("lang", "doc_id", draw.alias("draw"), F.substring("text", start.cast("int"), F.lit(PIECE)).alias("piece"))
            .withColumn("rank", rank).where(F.col("rank") <= per_language))
    return [(r.lang, r.piece) for r in sorted(rows.collect(), key=lambda r: (r.rank, r.lang))]


def train(pieces: list[tuple[str, str]], steps: int = 240, rows: int = 160, width: int = 48,
          rate: float = 0.02) -> Network:
    """Fit a network to labelled pieces by Adam; every language is drawn as often as any other."""
    languages = sorted({lang for lang, _ in pieces})
    network = Network.fresh(languages or [UNKNOWN])
    if len(languages) < 2:
        return network
    texts = {lang: np.frombuffer(b"\n".join(p.encode() for own, p in pieces if own == lang).ljust(width + 1), np.uint8)
             for lang in languages}
    draw = np.random.default_rng(7)
    mean, square = ([np.zeros_like(w) for w in network.weights] for _ in range(2))
    for step in range(1, steps + 1):
        labels = np.arange(rows) % len(languages)
        own = [texts[languages[k]] for k in labels]
        data = np.stack([o[(s := draw.integers(len(o) - width)):s + width] for o in own], 1)
        _, slopes = network.slopes(data, labels)
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, m, v in zip(network.weights, slopes, mean, square):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return network


def has_letter(text: Column) -> Column:
    return F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))


def predicted(network: Network, text: Column) -> Column:
    """Struct ``lang_pred``, ``score`` of a text column; ``und`` and 0 for null texts and texts without a letter."""
    @F.pandas_udf("lang_pred string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        chance = network.predict([t or "" for t in texts])
        best = chance.argmax(1)
        return pd.DataFrame({"lang_pred": np.array(network.languages, object)[best],
                             "score": np.clip(chance[np.arange(len(best)), best], 0, 1)})

    # Spark would otherwise read a text once for a filter on the result and again for the result.
    found = of.asNondeterministic()(text)
    return F.when(has_letter(text), found).otherwise(F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score")))
