"""Keep or reject documents by labelling their lines as content or boilerplate.

A linear-chain conditional random field labels the lines of a text: a line's
features (symbols, repetition, letters, length) and its neighbours' labels decide
together, so one odd line in a clean text doesn't count against it. Viterbi
decoding finds the best sequence. A document stays if at least half its words are
in content lines, and if it passes two plain rules: at least 50 words, and at most
half of them in repeated three-word sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulefold.llm.hashing import encoded, window_hashes, word_hashes
from rulefold.llm.sampling import labelled_sample

SYMBOLS = b"#*$%&|<>"
PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())
DIGITS = b"0123456789"
MIN_WORDS = 50
# the model learns from at most this many labelled documents, and from sequences of this many lines
SAMPLE_DOCS, SEQUENCE = 4000, 32
# a longer document is represented by so many sequences, drawn from its whole text
PER_DOC = 20
FEATURES = 9


@dataclass
class LineModel:
    """Weights for labelling a line boilerplate (state 1) against content (state 0)."""

    weights: np.ndarray
    steps: np.ndarray  # steps[a, b]: going from state a to state b


def _count(data: bytes, chars: bytes) -> int:
    return len(data) - len(data.translate(None, chars))


def describe_lines(data: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """(features, words per line, repeated lines) of the lines that hold a word."""
    seen, rows, sizes, repeats = set(), [], [], 0
    for line in data.split(b"\n"):
        words = line.split()
        if not words:
            continue
        again = line in seen
        repeats += again
        seen.add(line)
        n, chars = len(words), sum(map(len, words))
        rows.append((1.0, min(_count(line, SYMBOLS) / n, 2.0), _count(line, PUNCTUATION) / chars,
                     _count(line, DIGITS) / chars, again, 1 - len(set(words)) / n,
                     sum(map(bytes.__eq__, words, words[1:])) / n, n < 4, chars / n > 20))
        sizes.append(n)
    return np.array(rows, float).reshape(-1, FEATURES), np.array(sizes, np.int64), repeats


def viterbi(model: LineModel, features: np.ndarray) -> np.ndarray:
    """The likeliest sequence of states for the lines."""
    best = np.zeros(2)
    came = np.zeros((len(features), 2), dtype=np.int8)
    for i, line in enumerate(features @ model.weights):
        ways = best[:, None] + model.steps if i else np.zeros((2, 2))
        came[i] = ways.argmax(axis=0)
        best = ways.max(axis=0) + (0.0, line)
    states = np.zeros(len(features), dtype=np.int8)
    state = int(best.argmax())
    for i in range(len(features) - 1, -1, -1):
        states[i] = state
        state = came[i, state]
    return states


def drawn_sequences(data: bytes, most: int) -> list[np.ndarray]:
    """Features of up to ``most`` runs of SEQUENCE lines, drawn from the whole text by its checksum."""
    lines = describe_lines(data)[0]
    starts = np.arange(0, len(lines), SEQUENCE)
    if len(starts) > most:
        starts = np.sort(np.random.default_rng(zlib.crc32(data)).choice(starts, most, replace=False))
    return [lines[start:start + SEQUENCE] for start in starts]


def _spliced(sequences: list[np.ndarray], boilerplate: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Halves of a content and a boilerplate sequence joined in turns, with a label for each line."""
    half = [[x[:SEQUENCE // 2] for x, y in zip(sequences, boilerplate) if y == state] for state in (0, 1)]
    for i, pair in enumerate(zip(*half)):
        order = (0, 1) if i % 2 else (1, 0)
        yield np.vstack([pair[k] for k in order]), np.repeat(order, [len(pair[k]) for k in order])


def train(sequences: list[np.ndarray], boilerplate: list[int], rounds: int = 150, pull: float = 1e-3) -> LineModel:
    """Fit by the likelihood of the sequences' labels.

    All lines of a sequence bear its text's label. Spliced sequences are added, so that the
    model also meets places where content ends and boilerplate begins.
    """
    parts = [(x, np.full(len(x), y)) for x, y in zip(sequences, boilerplate)] + list(_spliced(sequences, boilerplate))
    if not parts:
        return LineModel(np.eye(FEATURES)[0] * -1.0, np.zeros((2, 2)))
    x = np.zeros((len(parts), SEQUENCE, FEATURES))
    real, y = np.zeros((2, len(parts), SEQUENCE))
    for i, (rows, states) in enumerate(parts):
        x[i, :len(rows)], real[i, :len(rows)], y[i, :len(rows)] = rows, 1, states
    pairs = real[:, 1:].sum()
    theta, speed, size = np.zeros(FEATURES + 4), np.zeros(FEATURES + 4), np.zeros(FEATURES + 4)
    for step in range(1, rounds + 1):
        steps = theta[FEATURES:].reshape(2, 2)
        local = np.stack([np.zeros_like(real), x @ theta[:FEATURES]], axis=2)
        ahead, behind = np.zeros_like(local), np.zeros_like(local)
        ahead[:, 0] = local[:, 0]
        for t in range(1, SEQUENCE):
            come = np.logaddexp(ahead[:, t - 1, :1] + steps[0], ahead[:, t - 1, 1:] + steps[1]) + local[:, t]
            ahead[:, t] = np.where(real[:, t, None] > 0, come, ahead[:, t - 1])
        for t in range(SEQUENCE - 2, -1, -1):
            on = behind[:, t + 1] + local[:, t + 1]
            go = np.logaddexp(on[:, :1] + steps[:, 0], on[:, 1:] + steps[:, 1])
            behind[:, t] = np.where(real[:, t + 1, None] > 0, go, 0)
        total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
        likely = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total[:, None]) * real
        slope = np.zeros_like(theta)
        slope[:FEATURES] = np.einsum("st,stf->f", y * real - likely, x) / real.sum()
        for a in (0, 1):
            for b in (0, 1):
                seen = ((y[:, :-1] == a) * (y[:, 1:] == b) * real[:, 1:]).sum()
                want = np.exp(ahead[:, :-1, a] + steps[a, b] + local[:, 1:, b] + behind[:, 1:, b] - total[:, None])
                slope[FEATURES + 2 * a + b] = (seen - (want * real[:, 1:]).sum()) / max(pairs, 1)
        slope -= pull * theta
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope ** 2
        theta += 0.15 * (speed / (1 - 0.9 ** step)) / (np.sqrt(size / (1 - 0.99 ** step)) + 1e-8)
    return LineModel(theta[:FEATURES], theta[FEATURES:].reshape(2, 2))


def fit_line_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCS, per_doc: int = PER_DOC) -> LineModel:
    """Learn from at most ``sample`` documents whose ``quality`` is labelled 1 (good) or 0.

    Only the features of lines reach Spark's driver, of at most ``per_doc`` sequences per document.
    """
    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(quality, x.ravel()) for quality, text in zip(batch["quality"], batch["text"])
                     for x in drawn_sequences(encoded(text), per_doc)]
            yield pd.DataFrame(found, columns=["quality", "lines"])

    rated = labels.where("quality is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    rows = (labelled_sample(docs.select("doc_id", "text"), rated, sample)
            .mapInPandas(features, "quality int, lines array<double>").toArrow().to_pydict())
    return train([np.array(x).reshape(-1, FEATURES) for x in rows["lines"]], [int(q == 0) for q in rows["quality"]])


def measure(text: str | None, model: LineModel) -> tuple:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, content_share) of a text."""
    data = encoded(text)
    lines, sizes, repeats = describe_lines(data)
    triples = window_hashes(word_hashes(data), 3)
    _, place, uses = np.unique(triples, return_inverse=True, return_counts=True)
    covered = np.zeros(int(sizes.sum()), dtype=bool)
    again = np.flatnonzero(uses[place] > 1)
    for k in range(3):
        covered[again + k] = True
    content = sizes[viterbi(model, lines) == 0].sum() / max(sizes.sum(), 1) if len(lines) else 0.0
    chars = len(text) - _count(data, b" \t\n\r\x0b\x0c") if text else 0
    return int(sizes.sum()), chars, _count(data, SYMBOLS), repeats, int(covered.sum()), float(content)


def quality_rules(docs: DataFrame, model: LineModel, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` and a struct ``quality`` with the measures of each text and ``kept``.

    Null and empty texts, and texts of white space, have no words and are rejected.
    Other columns, null or not, have no influence, and repeated rows are judged alike.
    """
    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                  "content_share double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t, model) for t in texts], columns=[
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_share"])

    q = F.col("quality")
    failed = (q["n_words"] < MIN_WORDS) | (100 * q["n_repeat_words"] > 50 * q["n_words"])
    return (docs.withColumn("quality", judge(text_col))
            .withColumn("quality", q.withField("base_failed", failed)
                        .withField("kept", ~failed & (q["content_share"] >= 0.5))))
