"""Language identification: multinomial naive Bayes over hashed character n-grams.

Letters count in lower case and everything else is a break. The counts of all n-grams
of one to three characters are gathered from every training text, one table per task, and
summed by Spark. Scoring looks each n-gram up in a matrix of log-probabilities whose size
depends on the number of languages alone.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
UNKNOWN = "und"
# the matrix of log-probabilities has BUCKETS values for each language; there are fewer languages than this
MAX_LANGUAGES = 8000


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letters_and_breaks(text: str | None) -> np.ndarray:
    """Code points of the lower-case letters, with one space before the first word and after each word."""
    chars = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[chars]
    if not letter.any():
        return np.zeros(0, np.uint64)
    chars = np.where(letter, chars, 32)
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # one break after each word
    keep[:letter.argmax()] = False
    end = [] if chars[keep][-1] == 32 else [32]
    return np.concatenate(([32], chars[keep], end)).astype(np.uint64)


def ngrams(text: str | None) -> np.ndarray:
    """Buckets of a text's n-grams; empty if the text has no letter."""
    chars = letters_and_breaks(text)
    if not len(chars):
        return np.zeros(0, np.int64)
    pairs = chars[:-1] * np.uint64(0x1F3D5B79) + chars[1:]
    triples = pairs[:-1] * np.uint64(0x2545F491) + chars[2:]
    every = np.concatenate((chars[1:-1], pairs + np.uint64(1 << 40), triples + np.uint64(1 << 41)))
    return (every * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(49)).astype(np.int64)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS + 1, np.int64))
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            found = ngrams(text)
            if len(found):
                counts[lang][:BUCKETS] += np.bincount(found, minlength=BUCKETS)
                counts[lang][BUCKETS] += 1  # documents
    for lang, table in counts.items():
        used = np.flatnonzero(table)
        yield pd.DataFrame({"lang": lang, "bucket": used, "n": table[used]})


def fit_languages(docs: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """(languages, log-probability per bucket and language, log prior) from all rows with a ``lang``."""
    counts = (docs.where("lang is not null and text is not null").select("lang", "text")
              .mapInPandas(_count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))
    if counts.select("lang").distinct().limit(MAX_LANGUAGES + 1).count() > MAX_LANGUAGES:
        raise ValueError(f"over {MAX_LANGUAGES} values in lang: these can't be languages")
    table = counts.toArrow().to_pandas()
    languages = sorted(table["lang"].unique())
    sums = np.zeros((BUCKETS + 1, len(languages)))
    sums[table["bucket"], np.searchsorted(languages, table["lang"])] = table["n"]
    smooth = sums[:BUCKETS] + 0.5
    return languages, np.log(smooth / smooth.sum(axis=0)).astype(np.float32), np.log(sums[BUCKETS] / sums[BUCKETS].sum())


def identify_language(docs: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray],
                      text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` and a struct ``language`` (lang_pred, score).

    ``score`` is the posterior probability of the prediction. Null and empty texts and
    texts without a letter are ``und`` with score 0, as is every text if no training
    text had a language. Of equally likely languages the first by name is taken.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        languages, logs, prior = sent.value
        rows = []
        for text in texts:
            found = ngrams(text)
            if not len(found) or not languages:
                rows.append((UNKNOWN, 0.0))
                continue
            buckets, uses = np.unique(found, return_counts=True)
            sums = uses @ logs[buckets].astype(np.float64) + prior
            best = int(sums.argmax())
            rows.append((languages[best], float(1 / np.exp(sums - sums[best]).sum())))
        return pd.DataFrame(rows, columns=["lang_pred", "score"])

    return docs.withColumn("language", predict(text_col))
