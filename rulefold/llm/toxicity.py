"""Toxicity scores from two Kneser-Ney language models, one for toxic and one for ordinary text.

The models predict each letter of a word from the letters before it, so they know the
inflected and compounded forms of an insult too. Long letter sequences are counted for each
class. The shortest ones are counted over both classes together, and both models back off to
them: a rare expression is judged alike by both and says nothing.

A text's score compares the two log-likelihoods per letter over the whole text, and per word
over its most suspicious words: a few insults in a long text would vanish in its mean. A
logistic curve, fitted on texts that the models did not count, turns both into a probability.

All counting is done by Spark over all training texts, and the counts stay in Spark tables that
grow with the variety of the texts. They are sent to the executors in blocks of bounded size. A
block holds everything about the letters that follow certain pairs of letters, so each letter of a
text is judged by one block. With several blocks, the texts are read once for each, and the
evidence found so far is stored beside them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulefold.llm.hashing import mix
from rulefold.llm.language_id import letters_and_breaks
from rulefold.llm.sampling import join_narrow
from rulefold.session import drop_run_folder, shared_root, stored

# letters per sequence: class models use LONGEST down to SHORTEST, then the shared counts of pairs follow
LONGEST, SHORTEST = 5, 3
BITS = 9  # of a letter's number within a sequence
DISCOUNT = 0.75
# the mean evidence of so many most suspicious words counts besides the whole text
WORDS = (1, 2, 4, 8)
# the logistic curve is fitted on at most this many labelled texts
CURVE_DOCS = 10_000
CLASSES = ("toxic", "plain")
# distinct sequences in a block, about 60 bytes each; one pair's sequences stay together, even beyond this
BLOCK = 5_000_000
PAIR = (1 << 2 * BITS) - 1


def sequences(text: str | None) -> np.ndarray:
    """For each letter or break after a word, the number of the LONGEST letters that end with it."""
    letters = letters_and_breaks(text)
    if not len(letters):
        return np.zeros(0, np.int64)
    numbers = np.concatenate((np.full(LONGEST - 1, 32), letters[1:])).astype(np.int64) % ((1 << BITS) - 3)
    out = np.zeros(len(letters) - 1, np.int64)
    for k in range(LONGEST):
        out = (out << BITS) | numbers[k:k + len(out)]
    return out


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for toxic, texts in batch.groupby("toxic")["text"]:
            found, uses = np.unique(np.concatenate([sequences(t) for t in texts]), return_counts=True)
            yield pd.DataFrame({"seq": found, "toxic": uses * int(toxic), "plain": uses * (1 - int(toxic))})


class Places:
    """Finds the place of a number in an array of distinct ones.

    Each number asks for one slot of a table. Those that lose theirs to another one ask
    again in a smaller table, until all have a slot.
    """

    def __init__(self, numbers: np.ndarray):
        self.numbers = np.append(numbers, -1)
        self.tables = []
        left = np.arange(len(numbers), dtype=np.int32)
        while len(left) or not self.tables:
            factor = mix(np.array([len(self.tables) + 1], np.uint64)) | np.uint64(1)
            shift = np.uint64(64 - (2 * len(left) + 1).bit_length())
            slots = np.full(1 << 64 - int(shift), -1, np.int32)
            self.tables.append((factor, shift, slots))
            at = self._slots(numbers[left], factor, shift)
            slots[at] = left
            left = left[slots[at] != left]

    @staticmethod
    def _slots(numbers: np.ndarray, factor: np.ndarray, shift: np.uint64) -> np.ndarray:
        return (numbers.view(np.uint64) * factor >> shift).view(np.int64)

    def find(self, asked: np.ndarray) -> np.ndarray:
        """The place of each number, or -1."""
        factor, shift, slots = self.tables[0]
        out = slots[self._slots(asked, factor, shift)]
        other = np.flatnonzero(self.numbers[out] != asked)
        for factor, shift, slots in self.tables[1:]:
            other = other[out[other] >= 0]  # an empty slot says that the number is missing
            if not len(other):
                break
            out[other] = slots[self._slots(asked[other], factor, shift)]
            other = other[self.numbers[out[other]] != asked[other]]
        out[other] = -1
        return out


def _table(counts: DataFrame) -> tuple[Places, np.ndarray]:
    """Places of the sequences in the first column, and the other columns as rows with a 0 for missing sequences."""
    rows = counts.toArrow()
    values = np.zeros((rows.num_columns - 1, rows.num_rows + 1), np.float32)
    for k in range(len(values)):
        values[k, :-1] = rows.column(k + 1).to_numpy()
    return Places(rows.column(0).to_numpy().astype(np.int64)), values


class Block:
    """Tables of both language models for the letters that follow the pairs from ``first`` up to ``end``.

    Row 0 of a table is the toxic class, row 1 the ordinary one.
    """

    def __init__(self, tables: list[DataFrame], pairs: np.ndarray, first: int, end: int):
        self.pairs, self.first, self.end = pairs, first, end
        self.orders = []
        for length, counts in zip(range(LONGEST, SHORTEST - 1, -1), tables):
            counts = counts.where(_pair_before().between(first, end - 1))
            known, seen = _table(counts.select("seq", *CLASSES))
            contexts, before = _table(counts.groupBy(F.shiftright("seq", BITS)).agg(
                *[F.sum(c) for c in CLASSES], *[F.count_if(F.col(c) > 0) for c in CLASSES]))
            uses = np.maximum(before[:2], 1)
            self.orders.append((length, known, np.maximum(seen - DISCOUNT, 0), contexts, 1 / uses,
                                np.where(before[:2] > 0, DISCOUNT * before[2:] / uses, 1).astype(np.float32)))

    def add_evidence(self, found: np.ndarray, evidence: np.ndarray) -> None:
        """Fill in the log-likelihood of toxic less ordinary for each letter that this block judges."""
        before = found >> BITS & PAIR
        mine = np.flatnonzero((before >= self.first) & (before < self.end))
        found = found[mine]
        chance = self.pairs[found & PAIR]
        for length, known, seen, contexts, share, backoff in reversed(self.orders):
            part = found & ((1 << BITS * length) - 1)
            at, context = known.find(part), contexts.find(part >> BITS)
            chance = seen[:, at] * share[:, context] + backoff[:, context] * chance
        evidence[mine] = np.log(chance[0]) - np.log(chance[1])


def _pair_before():
    """The two letters before a sequence's last one; all that is looked up for that letter shares them."""
    return F.shiftright("seq", BITS).bitwiseAND(PAIR)


class ToxicityModel:
    """Counts of both language models in Spark tables, longest sequences first, and the curve."""

    def __init__(self, counts: DataFrame):
        self.tables = []
        for length in range(LONGEST, SHORTEST - 1, -1):
            self.tables.append(counts)
            # a shorter sequence counts once for each letter that stands before it
            shorter = F.col("seq").bitwiseAND((1 << BITS * (length - 1)) - 1)
            counts = counts.groupBy(shorter.alias("seq")).agg(
                *[F.count_if(F.col(c) > 0).alias(c) for c in CLASSES]).checkpoint()
        rows = counts.select("seq", F.col("toxic") + F.col("plain")).toArrow()
        pairs = np.full(PAIR + 1, 0.1, np.float32)
        pairs[rows.column(0).to_numpy()] += rows.column(1).to_numpy()
        pairs = pairs.reshape(1 << BITS, 1 << BITS)
        self.pairs = (pairs / pairs.sum(axis=1, keepdims=True)).ravel()
        # one row for each pair of letters, however large the corpus
        sizes = self.tables[0].groupBy(_pair_before().alias("pair")).count().orderBy("pair").toArrow()
        turns = np.flatnonzero(np.diff(np.cumsum(sizes.column(1).to_numpy()) // BLOCK)) + 1
        self.bounds = [0, *sizes.column(0).to_numpy()[turns].tolist(), PAIR + 1]
        self.curve = np.zeros(len(WORDS) + 2)
        self.curve[-1] = -1.0
        self._sent = None

    def block(self, number: int) -> Block:
        return Block(self.tables, self.pairs, *self.bounds[number:number + 2])

    def sent(self, number: int):
        """The block as a broadcast; the last one sent is kept for the next caller."""
        if self._sent is None or self._sent[0] != number:
            self._sent = number, self.tables[0].sparkSession.sparkContext.broadcast(self.block(number))
        return self._sent[1]


def _features(found: np.ndarray, evidence: np.ndarray) -> np.ndarray:
    """Log-likelihood of toxic less ordinary: per letter of the text, and of its most suspicious words."""
    if not len(found):
        return np.zeros(len(WORDS) + 1)
    ends = np.flatnonzero((found & ((1 << BITS) - 1)) == 32)
    words = np.sort(np.add.reduceat(evidence, np.concatenate(([0], ends[:-1] + 1))))[::-1]
    return np.array([evidence.mean(), *[words[:n].sum() / n for n in WORDS]])


def _judge(docs: DataFrame, model: ToxicityModel, text_col: str, name: str, kind: str,
           result: Callable[[np.ndarray], object]) -> DataFrame:
    """Add column ``name``: ``result`` of each text's features."""
    held = name + "_evidence"
    while held.lower() in map(str.lower, docs.columns):
        held += "_"

    def reader(number: int, last: bool):
        sent = model.sent(number)

        def read(texts: pd.Series, so_far: pd.Series) -> pd.Series:
            out = []
            for text, known in zip(texts, so_far):
                found = sequences(text)
                evidence = np.frombuffer(known, np.float32).copy() if known else np.zeros(len(found), np.float32)
                sent.value.add_evidence(found, evidence)
                out.append(result(_features(found, evidence)) if last else evidence.tobytes())
            return pd.Series(out, dtype=object)

        return F.pandas_udf(read, kind if last else "binary")(text_col, held)

    docs, written = docs.withColumn(held, F.lit(None).cast("binary")), None
    blocks = len(model.bounds) - 1
    for number in range(blocks - 1):
        docs, at = stored(docs.withColumn(held, reader(number, last=False)), "toxicity")
        if written:
            drop_run_folder(docs.sparkSession, written)
        written = at
    return docs.withColumn(name, reader(blocks - 1, last=True)).drop(held)


def _fit_curve(features: np.ndarray, toxic: np.ndarray, pull: float = 1e-2, rounds: int = 30) -> np.ndarray:
    """Weights and offset of a logistic regression, by Newton's method."""
    x = np.column_stack([features, np.ones(len(features))])
    theta = np.zeros(x.shape[1])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        slope = x.T @ (toxic - chance) - pull * theta
        bend = (x * (chance * (1 - chance))[:, None]).T @ x + pull * np.eye(len(theta))
        theta += np.linalg.solve(bend, slope)
    return theta


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from all documents whose ``toxic`` label is 0 or 1.

    Up to CURVE_DOCS documents, and no more than about a quarter, fit the logistic curve; all
    others are counted in the language models.
    """
    shared_root(docs.sparkSession)
    marks = labels.where("toxic is not null and doc_id is not null").select(
        "doc_id", F.col("toxic").cast("int").alias("toxic"))
    texts = docs.select("doc_id", "text")
    order = F.xxhash64("doc_id")
    for_curve = marks.where(order % 4 == 0).orderBy(order, "doc_id").limit(CURVE_DOCS).checkpoint()
    counted = marks.join(F.broadcast(for_curve), "doc_id", "left_anti")
    counts = (join_narrow(texts, counted, "doc_id").select("toxic", "text")
              .mapInPandas(_count, "seq long, toxic long, plain long")
              .groupBy("seq").agg(*[F.sum(c).alias(c) for c in CLASSES]).checkpoint())
    model = ToxicityModel(counts)
    rows = (_judge(texts.join(F.broadcast(for_curve), "doc_id"), model, "text", "x", "array<double>", lambda x: x)
            .select("toxic", "x").toArrow().to_pydict())
    if rows["toxic"]:
        model.curve = _fit_curve(np.array(rows["x"]), np.array(rows["toxic"]))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` and ``toxicity``, the probability from 0 to 1 that the text is toxic.

    Null and empty texts and texts without words get the curve's value for no evidence.
    Without labelled texts every score is the same, below one half.
    """
    *weights, offset = model.curve
    return _judge(docs, model, text_col, "toxicity", "double",
                  lambda x: float(1 / (1 + np.exp(-(x @ np.array(weights) + offset)))))
