"""Language identification with a small bidirectional gated recurrent network over bytes.

The network reads the bytes of each word in both directions and gives every byte position a probability
for each language.  A document's probabilities are the mean over its letter positions.  Training is plain
backpropagation through time in numpy, on words from a bounded sample of labelled documents.

Equal words give equal labels, so a batch of documents runs each distinct word through the network once
and counts it as often as it occurs.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnlake.llm.common import read_table, slices, without

UNKNOWN = "und"
# Labelled documents of each language that the network learns from; they are chosen by a hash.
TRAINING_DOCUMENTS = 300
# Longer texts give the sample one piece of this many characters, from a place chosen by the hash.
TRAINING_CHARACTERS = 20_000
# Longer words run through the network in pieces: of so many bytes when texts are judged, and when it learns.
LONGEST = 32
TRAINING_BYTES = 14
UNITS, STEPS, BATCH = 16, 500, 512
_ASCII_LETTER = re.compile("[A-Za-z]")
_IS_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)] + [False])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass
class Network:
    """Weights by name: for each direction ``i`` (byte to gates), ``u`` (state to gates), and ``o`` (states to
    languages).  Gates lie side by side: update, reset, candidate."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    @staticmethod
    def fresh(languages: list[str], units: int = UNITS, seed: int = 7) -> Network:
        r = np.random.default_rng(seed)
        weights = {f"i{d}": r.normal(0, 0.3, (257, 3 * units)) for d in "fb"}
        weights |= {f"u{d}": r.normal(0, units**-0.5, (units, 3 * units)) for d in "fb"}
        weights["o"] = r.normal(0, units**-0.5, (2 * units + 1, len(languages)))
        return Network(languages, {k: w.astype(np.float32) for k, w in weights.items()})

    def _run(self, codes: np.ndarray, d: str, keep: bool) -> tuple[np.ndarray, list]:
        """States of one direction for every position of ``codes`` (words x positions; 256 pads)."""
        table, recurrent = self.weights[f"i{d}"], self.weights[f"u{d}"]
        n, units = recurrent.shape[0], recurrent.shape[0]
        state = np.zeros((len(codes), units), dtype=np.float32)
        states, trace = np.empty((codes.shape[1], len(codes), units), dtype=np.float32), []
        for t in range(codes.shape[1]) if d == "f" else range(codes.shape[1] - 1, -1, -1):
            given = table[codes[:, t]]
            gates = _sigmoid(given[:, : 2 * n] + state @ recurrent[:, : 2 * n])
            update, reset = gates[:, :n], gates[:, n:]
            candidate = np.tanh(given[:, 2 * n :] + (reset * state) @ recurrent[:, 2 * n :])
            live = (codes[:, t] < 256)[:, None]
            new = np.where(live, state + update * (candidate - state), state)
            if keep:
                trace.append((t, state, update, reset, candidate, live))
            state = states[t] = new
        return states, trace

    def _probabilities(self, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
        out = self.weights["o"]
        n = forward.shape[2]
        score = forward @ out[:n] + backward @ out[n : 2 * n] + out[-1]
        score = np.exp(score - score.max(axis=2, keepdims=True))
        return score / score.sum(axis=2, keepdims=True)

    def label(self, codes: np.ndarray) -> np.ndarray:
        """Language probabilities of every position: positions x words x languages."""
        return self._probabilities(self._run(codes, "f", False)[0], self._run(codes, "b", False)[0])

    def gradients(self, codes: np.ndarray, language: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss over the positions of ``codes`` and its gradient, by backpropagation through time."""
        forward, ftrace = self._run(codes, "f", True)
        backward, btrace = self._run(codes, "b", True)
        chance = self._probabilities(forward, backward)
        live = (codes.T < 256)[:, :, None]
        total = live.sum()
        loss = -np.log(np.take_along_axis(chance, language[None, :, None], axis=2) + 1e-9)
        error = chance.copy()
        np.put_along_axis(error, np.broadcast_to(language[None, :, None], (*error.shape[:2], 1)), 0, axis=2)
        error += np.where(np.arange(error.shape[2]) == language[None, :, None], chance - 1, 0)
        error *= live / total
        out, n = self.weights["o"], forward.shape[2]
        grads = {k: np.zeros_like(w) for k, w in self.weights.items()}
        grads["o"] = np.concatenate(
            [np.tensordot(s, error, ([0, 1], [0, 1])) for s in (forward, backward)] + [error.sum(axis=(0, 1))[None]]
        )
        for d, trace, rows in (("f", ftrace, out[:n]), ("b", btrace, out[n : 2 * n])):
            recurrent, carried = self.weights[f"u{d}"], np.zeros((len(codes), n), dtype=np.float32)
            for t, state, update, reset, candidate, on in reversed(trace):
                carried = carried + error[t] @ rows.T
                moved = np.where(on, carried, 0)
                by_candidate = moved * update * (1 - candidate**2)
                back = by_candidate @ recurrent[:, 2 * n :].T
                gates = np.concatenate(
                    [moved * (candidate - state) * update * (1 - update), back * state * reset * (1 - reset)], axis=1
                )
                grads[f"u{d}"][:, : 2 * n] += state.T @ gates
                grads[f"u{d}"][:, 2 * n :] += (reset * state).T @ by_candidate
                np.add.at(grads[f"i{d}"], codes[:, t], np.concatenate([gates, by_candidate], axis=1))
                through = moved * (1 - update) + back * reset + gates @ recurrent[:, : 2 * n].T
                carried = np.where(on, through, carried)
        return float((loss * live).sum() / total), grads


def byte_codes(words: list[bytes]) -> np.ndarray:
    """Words as rows of byte values, padded with 256."""
    width = max(map(len, words))
    codes = np.full((len(words), width), 256, dtype=np.int16)
    length = np.fromiter(map(len, words), np.int64, len(words))
    codes[np.arange(width) < length[:, None]] = np.frombuffer(b"".join(words), dtype=np.uint8)
    return codes


def train(texts: list[str], languages: list[str], steps: int = STEPS, seed: int = 7) -> Network:
    """Fit a network to labelled texts; each step takes as many words of every language."""
    r = np.random.default_rng(seed)
    names = sorted(set(languages))
    words = [
        [
            w[a : a + TRAINING_BYTES]
            for t, own in zip(texts, languages) if own == name
            for w in t.encode().split()
            for a in range(0, len(w), TRAINING_BYTES)
        ] or [b" "]
        for name in names
    ]
    network = Network.fresh(names, seed=seed)
    mean = {k: np.zeros_like(w) for k, w in network.weights.items()}
    square = {k: np.zeros_like(w) for k, w in network.weights.items()}
    each = max(1, BATCH // len(names))
    for step in range(1, steps + 1):
        batch = [some[i] for some in words for i in r.integers(0, len(some), each)]
        _, grads = network.gradients(byte_codes(batch), np.repeat(np.arange(len(names)), each))
        rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, g in grads.items():  # Adam
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g**2
            network.weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
    return network


def _has_letter(text: str) -> bool:
    return _ASCII_LETTER.search(text) is not None or any(map(str.isalpha, text))


def _word_sums(network: Network, words: list[bytes]) -> np.ndarray:
    """For each word, its letter positions' summed probabilities, and their number in the last column."""
    pieces = [(i, w[a : a + LONGEST]) for i, w in enumerate(words) for a in range(0, max(1, len(w)), LONGEST)]
    pieces.sort(key=lambda p: len(p[1]))
    sums = np.zeros((len(words), len(network.languages) + 1))
    for at in range(0, len(pieces), 4096):
        some = pieces[at : at + 4096]
        if not some[-1][1]:
            continue
        codes = byte_codes([w for _, w in some])
        letters = _IS_LETTER[codes.T].astype(np.float32)
        chance = np.einsum("twl,tw->wl", network.label(codes), letters)
        np.add.at(sums, [i for i, _ in some], np.column_stack([chance, letters.sum(axis=0)]))
    return sums


def classify(network: Network, texts: list[str]) -> np.ndarray:
    """Language probabilities of each whole text; rows of zeros for texts without letters."""
    parts = pc.utf8_split_whitespace(pa.array(texts, pa.string()))
    encoded = parts.values.dictionary_encode()
    sums = _word_sums(network, [w.encode() for w in encoded.dictionary.to_pylist()])
    owner = np.repeat(np.arange(len(texts)), np.diff(parts.offsets.to_numpy()))
    index = encoded.indices.to_numpy()
    totals = np.stack([np.bincount(owner, sums[index, k], len(texts)) for k in range(sums.shape[1])], axis=1)
    return totals[:, :-1] / np.maximum(totals[:, -1:], 1)


def _prediction(text: Column, network: Network | None) -> Column:
    @F.arrow_udf("struct<lang: string, score: double>")
    def predicted(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for _, some in slices(texts, 4 << 20):
            chance = classify(network, some) if network else np.zeros((len(some), 1))
            for text, row in zip(some, chance):
                best = int(row.argmax())
                known = row[best] > 0 and _has_letter(text)
                names.append(network.languages[best] if known else UNKNOWN)
                scores.append(min(1.0, float(row[best])) if known else 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return predicted(text)


def learn(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> Network | None:
    """Train on up to ``documents`` different documents of each language of ``labelled`` (``doc_id``, ``text``,
    ``lang``), so that rare languages are learned too.

    Those with the lowest hashes of ``doc_id`` and ``text`` are taken, so that missing and repeated ids do no harm;
    only they reach the driver, long texts as a piece of ``TRAINING_CHARACTERS``.  Rows without text or language
    are ignored.  None if no row is left."""
    known = labelled.where("lang IS NOT NULL AND text <> ''").withColumn("_hash", F.xxhash64("doc_id", "text"))
    start = F.pmod("_hash", F.greatest(F.length("text") - TRAINING_CHARACTERS, F.lit(0)) + 1).cast("int") + 1
    known = known.select("doc_id", F.substring("text", start, F.lit(TRAINING_CHARACTERS)).alias("text"), "lang", "_hash")
    counts = known.groupBy(F.col("lang").alias("_lang")).agg(F.approx_count_distinct("_hash").alias("_n"))
    # Half as many again and a few more pass the hash, as the counts are estimates; the exact number is cut from them.
    parts, enough = 1 << 30, 1.5 * documents + 50
    near = known.join(F.broadcast(counts), F.col("lang") == F.col("_lang")).where(
        F.pmod("_hash", F.lit(parts)) < F.lit(parts * enough) / F.col("_n")
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.pmod("_hash", F.lit(parts)), "_hash"))
    chosen = near.dropDuplicates(["lang", "_hash"]).withColumn("_place", place).where(F.col("_place") <= documents)
    sample = chosen.select("doc_id", "text", "lang").collect()
    sample.sort(key=lambda r: (str(r.doc_id), r.text))
    return train([r.text for r in sample], [r.lang for r in sample]) if sample else None


def identify(docs: DataFrame, network: Network | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), judged by the whole text alone.

    Texts that are NULL or have no letter get ``und`` and 0, as do all texts if there is no network.
    Columns with these names are replaced."""
    found = without(docs, "lang_pred", "score").withColumn("_pred", _prediction(F.col("text"), network))
    return found.withColumns({"lang_pred": F.col("_pred.lang"), "score": F.col("_pred.score")}).drop("_pred")


def held_out() -> Column:
    """True for the quarter of documents that the network never learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, and whether it was held out from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    network = learn(docs.where(~held_out()))
    found = identify(docs.select("doc_id", "text"), network)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
