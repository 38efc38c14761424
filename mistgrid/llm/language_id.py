"""Language identification with a small bidirectional recurrent network over bytes.

Each direction is a gated recurrent layer with an update gate. The two hidden
states label every byte of a text with language probabilities, and their mean
over the whole text is the document's. Texts are read in windows of
``WINDOW`` bytes, all windows of a batch at once, so no part is skipped and
the work per byte is the same for short and long texts.

The network is trained in numpy by backpropagation through time on a bounded
sample of labelled documents and sent to the tasks, where it is a few
thousand numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mistgrid.llm.text import free_name

WINDOW = 128
HIDDEN = 8
BATCH = 2048
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Languages and the network's weights; no languages: everything is undetermined."""

    languages: list[str]
    weights: dict[str, np.ndarray]


def run_layer(codes: np.ndarray, table: np.ndarray, recur: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Hidden states (time, batch, hidden) of a gated layer over byte codes (time, batch)."""
    hidden = recur.shape[0]
    state = np.zeros((codes.shape[1], hidden), np.float32)
    out = np.empty((*codes.shape, hidden), np.float32)
    for t, code in enumerate(codes):
        signal = np.tanh(table[code] + state @ recur)
        gate, new = 0.5 * signal[:, :hidden] + 0.5, signal[:, hidden:]
        if trace is not None:
            trace.append((state, gate, new))
        state = state + gate * (new - state)
        out[t] = state
    return out


def label_positions(codes: np.ndarray, weights: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Language probabilities (time, batch, language) of every byte, and the states they come from."""
    states = np.concatenate([run_layer(codes, weights["table_on"], weights["recur_on"]),
                             run_layer(codes[::-1], weights["table_back"], weights["recur_back"])[::-1]], axis=2)
    return softmax(states @ weights["out"] + weights["bias"]), states


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


def layer_gradients(codes: np.ndarray, recur: np.ndarray, trace: list, upstream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of a layer's byte table and recurrent weights, from the last step to the first."""
    hidden = recur.shape[0]
    signals = np.empty((*codes.shape, 2 * hidden), np.float32)
    recur_grad, carried = np.zeros_like(recur), 0.0
    for t in range(len(codes) - 1, -1, -1):
        state, gate, new = trace[t]
        down = upstream[t] + carried
        signals[t, :, :hidden] = down * (new - state) * 2 * gate * (1 - gate)  # of 0.5 * tanh + 0.5
        signals[t, :, hidden:] = down * gate * (1 - new * new)
        recur_grad += state.T @ signals[t]
        carried = down * (1 - gate) + signals[t] @ recur.T
    flat, per_code = codes.ravel(), signals.reshape(-1, 2 * hidden)
    table_grad = np.stack([np.bincount(flat, per_code[:, k], 256) for k in range(2 * hidden)], axis=1)
    return table_grad.astype(np.float32), recur_grad


def train_network(codes: np.ndarray, labels: np.ndarray, n_labels: int, updates: int = 200, batch: int = 256,
                  rate: float = 0.01, seed: int = 7) -> dict[str, np.ndarray]:
    """Weights fitted to windows ``codes`` (window, WINDOW; 0 pads) with one label each.

    Adam makes at least ``updates`` steps, in whole passes over the windows.
    """
    rng = np.random.default_rng(seed)
    weights = {"out": rng.normal(0, 0.3, (2 * HIDDEN, n_labels)), "bias": np.zeros(n_labels)}
    for way in ("on", "back"):
        weights |= {f"table_{way}": rng.normal(0, 0.5, (256, 2 * HIDDEN)), f"recur_{way}": rng.normal(0, 0.3, (HIDDEN, 2 * HIDDEN))}
    weights = {k: v.astype(np.float32) for k, v in weights.items()}
    mean, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    step = 0
    while step < updates and len(codes):
        order = rng.permutation(len(codes))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            grads = network_gradients(np.ascontiguousarray(codes[rows].T), labels[rows], weights)
            step += 1
            for k, g in grads.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                weights[k] = weights[k] - rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
    return weights


def network_gradients(codes: np.ndarray, labels: np.ndarray, weights: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Gradients of the mean cross-entropy over all positions that are not padding."""
    on: list = []
    back: list = []
    states = np.concatenate([run_layer(codes, weights["table_on"], weights["recur_on"], on),
                             run_layer(codes[::-1], weights["table_back"], weights["recur_back"], back)[::-1]], axis=2)
    error = softmax(states @ weights["out"] + weights["bias"])
    error[:, np.arange(len(labels)), labels] -= 1
    real = (codes > 0)[:, :, None]
    error *= real / max(1, real.sum())
    upstream = error @ weights["out"].T
    grads = {"out": np.einsum("tbh,tbl->hl", states, error, optimize=True), "bias": error.sum((0, 1))}
    grads["table_on"], grads["recur_on"] = layer_gradients(codes, weights["recur_on"], on, upstream[:, :, :HIDDEN])
    grads["table_back"], grads["recur_back"] = layer_gradients(codes[::-1], weights["recur_back"], back, upstream[::-1, :, HIDDEN:])
    return grads


def cut_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte windows of all texts (window, WINDOW; padded with 0), each one's text number, and text lengths."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    sizes = np.diff(ends)
    counts = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(texts)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    raw = np.concatenate([np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), np.zeros(WINDOW, np.uint8)])
    starts = ends[:-1][owner] + number * WINDOW
    windows = np.lib.stride_tricks.sliding_window_view(raw, WINDOW)[starts]
    windows[np.arange(WINDOW) >= (ends[1:][owner] - starts)[:, None]] = 0
    return windows, owner, sizes


def text_probabilities(texts: pa.Array, weights: dict[str, np.ndarray]) -> np.ndarray:
    """Mean language probabilities (text, language) over all bytes of each text."""
    windows, owner, sizes = cut_windows(texts)
    total = np.zeros((len(texts), len(weights["bias"])))
    for at in range(0, len(windows), BATCH):
        codes = np.ascontiguousarray(windows[at:at + BATCH].T)
        chances, _ = label_positions(codes, weights)
        np.add.at(total, owner[at:at + BATCH], np.einsum("tbl,tb->bl", chances, (codes > 0).astype(np.float32)))
    return total / np.maximum(total.sum(1, keepdims=True), 1e-9) if len(sizes) else total


def labelled_windows(docs: DataFrame, text_col: str, lang_col: str, id_col: str, per_language: int) -> DataFrame:
    """About ``per_language`` passages a language, from places spread over its documents."""
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    share = known.groupBy(lang_col).agg((F.lit(per_language) / F.count(F.lit(1))).alias("_share"))
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1 << 20)) / float(1 << 20)
    places = F.pmod(F.xxhash64(F.col(id_col), F.lit("place")), F.greatest(F.length(text_col) - WINDOW, F.lit(1)))
    return (known.join(F.broadcast(share), lang_col).where(draw < F.col("_share"))
            .select(F.col(lang_col).alias("lang"), F.substr(F.col(text_col), (places + 1).cast("int"), F.lit(WINDOW)).alias("text")))


def train_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                         per_language: int = 2000) -> LanguageModel:
    """A model of the languages in ``lang_col``, from about ``per_language`` passages of each.

    Rows without a language or without a letter are not used. Languages are
    few by nature, so the sample that reaches the caller is bounded.
    """
    sample = labelled_windows(docs, text_col, lang_col, id_col, per_language).toArrow()
    languages = sorted(set(sample["lang"].to_pylist()))
    if not languages:
        return LanguageModel([], {})
    order = np.argsort(sample["text"].to_numpy(zero_copy_only=False).astype(str), kind="stable")
    texts = sample["text"].combine_chunks().take(pa.array(order))
    labels = np.searchsorted(languages, np.array(sample["lang"].to_pylist())[order])
    windows, owner, _ = cut_windows(texts)
    return LanguageModel(languages, train_network(windows, labels[owner], len(languages)))


def with_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_out: str = "lang_pred",
                  score_out: str = "score") -> DataFrame:
    """``docs`` with the predicted language and its mean probability over the text.

    A text that is null, or has no letter, is ``und`` with score 0, as is
    every text if the model has no languages. Only the text is looked at;
    all rows and other columns are kept, and the two new columns replace
    any of the same name.
    """
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chances = text_probabilities(texts, model.weights)
            best = chances.argmax(1) if len(chances) else np.zeros(0, int)
            yield pa.StructArray.from_arrays(
                [pa.array([model.languages[k] for k in best], pa.string()),
                 pa.array(np.minimum(chances.max(1), 1.0) if len(chances) else [], pa.float64())], ["lang", "score"])

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    guess: Column = nothing
    if model.languages:
        guess = F.arrow_udf(predict, "lang string, score double")(F.col(text_col))
    readable = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    spare = free_name(docs, "guess")
    return (docs.withColumn(spare, guess).withColumn(spare, F.when(readable, F.col(spare)).otherwise(nothing))
            .withColumns({lang_out: F.col(f"{spare}.lang"), score_out: F.col(f"{spare}.score")}).drop(spare))
