"""Find benchmark passages in training texts with suffix arrays, and remove the texts that hold them.

The texts are dealt into shards that one task can sort. A shard's suffix array lists the
places where a word of the benchmark stands, in the order of the words that follow. Places
that continue alike lie side by side, so a binary search takes every suffix of the
benchmark to all places that match it, and shows for each of them how many words match.
Matches of a whole window count. Since each text lies in one shard, nothing is shuffled.

The benchmark is searched in blocks of bounded size, whatever its own size is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rulefold.llm.hashing import chunks, encoded, words_of
from rulefold.session import shared_root

WINDOW = 10
# characters of benchmark text in a block, bytes of training text in a shard, places looked at in one go
BLOCK, SHARD, PLACES = 1 << 26, 1 << 22, 1 << 21
# words are runs of ASCII letters, ASCII digits and anything beyond ASCII; A-Z count as a-z
_FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

FOUND = "n_words long, starts array<bigint>, ends array<bigint>, longest long, items array<string>"


@dataclass
class Passages:
    """A block of benchmark items: their words in one row, and their suffixes that can hold a window."""

    vocabulary: np.ndarray  # hashes of all words, sorted; word i has number i + 1
    words: np.ndarray
    start: np.ndarray  # per suffix: where it starts in ``words``,
    left: np.ndarray   # how many words it has,
    needed: np.ndarray  # how many of them make a window,
    item: np.ndarray   # and the item it belongs to
    names: list[str | None]


def read_passages(items: pd.DataFrame) -> Passages:
    """``items`` has columns ``item`` and ``text``."""
    hashes, bounds = words_of([encoded(t).translate(_FOLDED) for t in items["text"]])
    vocabulary, words = np.unique(hashes, return_inverse=True)
    item = np.repeat(np.arange(len(items)), np.diff(bounds))
    start = np.arange(len(words))
    left, needed = bounds[item + 1] - start, np.minimum(WINDOW, np.diff(bounds))[item]
    whole = left >= needed
    return Passages(vocabulary, words + 1, start[whole], left[whole], needed[whole], item[whole],
                    [None if pd.isna(name) else str(name) for name in items["item"]])


def suffix_array(words: np.ndarray, known: int, depth: int) -> np.ndarray:
    """Places of all words but 0, ordered by up to ``depth`` words from there to the next 0.

    ``words`` holds numbers up to ``known`` and ends with at least 2 * ``depth`` + 62 zeros.
    """
    bits = max(int(known).bit_length(), 1)
    places, span = np.flatnonzero(words), 62 // bits
    keys = np.zeros(len(places), np.int64)
    for i in range(span):
        keys = keys << bits | words[places + i]
    turn = keys.argsort(kind="stable")
    order, keys = places[turn], keys[turn]
    heads = np.concatenate(([True], keys[1:] != keys[:-1]))[:len(order)]
    rank = np.zeros(len(words), np.int64)
    while span < depth:
        tied = np.flatnonzero(~heads | ~np.append(heads[1:], True)[:len(heads)])
        if not len(tied):
            break
        rank[order] = np.maximum.accumulate(np.where(heads, np.arange(len(order)), 0)) + 1
        at = order[tied]
        keys = rank[at] << 32 | rank[at + span]  # equal so far, then by as many words again
        turn = keys.argsort(kind="stable")
        order[tied], keys = at[turn], keys[turn]
        heads[tied] = np.concatenate(([True], keys[1:] != keys[:-1]))
        span *= 2
    return order


def _edge(column: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
    """First place from ``low`` to ``high`` in ``order`` whose word in ``column`` is ``value`` or more."""
    low, high = low.copy(), high.copy()
    going = np.flatnonzero(low < high)
    while len(going):
        middle = (low[going] + high[going]) // 2
        less = column[order[middle]] < value[going]
        low[going[less]] = middle[less] + 1
        high[going[~less]] = middle[~less]
        going = going[low[going] < high[going]]
    return low


def matches(words: np.ndarray, order: np.ndarray, passages: Passages) -> np.ndarray:
    """Rows (from, to, suffix, length): the places ``order[from:to]`` match that suffix for just so many words."""
    live = np.arange(len(passages.start))
    low, high = np.zeros(len(live), np.int64), np.full(len(live), len(order))
    found, length = [np.zeros((0, 4), np.int64)], 0
    while len(live):
        column, value = words[length:], passages.words[passages.start[live] + length]
        first = _edge(column, order, low, high, value)
        last = _edge(column, order, first, high, value + 1)
        done = passages.left[live] == length + 1
        for start, end, size, rows in ((low, first, length, passages.needed[live] <= length),
                                       (last, high, length, passages.needed[live] <= length),
                                       (first, last, length + 1, done)):
            rows = np.flatnonzero(rows & (start < end))
            found.append(np.stack([start[rows], end[rows], live[rows], np.full(len(rows), size)], axis=1))
        going = ~done & (first < last)
        live, low, high, length = live[going], first[going], last[going], length + 1
    return np.concatenate(found)


def _places(found: np.ndarray, order: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(place, suffix, length) of all matches, in portions of bounded size."""
    sizes = found[:, 1] - found[:, 0]
    for portion in np.split(np.arange(len(found)), np.flatnonzero(np.diff(np.cumsum(sizes) // PLACES)) + 1):
        n = sizes[portion]
        rows = np.repeat(portion, n)
        within = np.arange(len(rows)) - np.repeat(np.cumsum(n) - n, n)
        yield order[found[rows, 0] + within], found[rows, 2], found[rows, 3]


def search(texts: list[bytes], passages: Passages) -> list[tuple]:
    """For each text: words, starts and ends of the runs of matched words, longest match, and the items matched."""
    hashes, bounds = words_of([t.translate(_FOLDED) for t in texts])
    counts = np.diff(bounds)
    if not len(passages.start):
        return [(int(n), [], [], 0, []) for n in counts]
    number = np.minimum(np.searchsorted(passages.vocabulary, hashes), len(passages.vocabulary) - 1)
    number = np.where(passages.vocabulary[number] == hashes, number + 1, 0)
    # a 0 after each text keeps matches within it
    bounds = bounds + np.arange(len(bounds))
    depth = int(passages.left.max())
    words = np.zeros(bounds[-1] + 2 * depth + 62, np.int64)
    words[np.arange(len(number)) + np.repeat(np.arange(len(texts)), counts)] = number
    order = suffix_array(words, len(passages.vocabulary), depth)

    cover, longest, pairs = np.zeros(len(words) + 1, np.int64), np.zeros(len(texts), np.int64), []
    for place, suffix, length in _places(matches(words, order, passages), order):
        np.add.at(cover, place, 1)
        np.add.at(cover, place + length, -1)
        text = np.searchsorted(bounds, place, side="right") - 1
        np.maximum.at(longest, text, length)
        pairs.append(np.unique(text * len(passages.names) + passages.item[suffix]))
    text, item = np.divmod(np.unique(np.concatenate(pairs)), len(passages.names))
    edges = np.flatnonzero(np.diff(np.cumsum(cover) > 0, prepend=False))
    starts, ends = edges[0::2], edges[1::2]
    runs, named = np.searchsorted(starts, bounds), np.searchsorted(text, np.arange(len(texts) + 1))
    return [(int(n), starts[runs[i]:runs[i + 1]] - bounds[i], ends[runs[i]:runs[i + 1]] - bounds[i], int(longest[i]),
             sorted({passages.names[k] for k in item[named[i]:named[i + 1]]} - {None})) for i, n in enumerate(counts)]


def _joined(found: tuple, before: dict) -> tuple:
    """What two blocks of the benchmark found in one text."""
    n, starts, ends, longest, items = found
    runs = []
    for start, end in sorted([*zip(starts, ends), *zip(before["starts"], before["ends"])]):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(end, runs[-1][1])
        else:
            runs.append([start, end])
    return (n, [r[0] for r in runs], [r[1] for r in runs], max(longest, before["longest"]),
            sorted({*items, *before["items"]}))


def _searcher(spark: SparkSession, passages: Passages):
    sent = spark.sparkContext.broadcast(passages)

    @F.pandas_udf(FOUND)
    def searched(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        for batch, before in batches:
            found = [row for _, texts in chunks(batch, SHARD) for row in search(texts, sent.value)]
            found = [row if old["starts"] is None else _joined(row, old)
                     for row, old in zip(found, before.to_dict("records"))]
            yield pd.DataFrame(found, columns=["n_words", "starts", "ends", "longest", "items"])
    return searched


def _search_all(rows: DataFrame, benchmark: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """``rows`` (row, text) with ``found``, what all blocks of the benchmark found in the text."""
    spark = rows.sparkSession
    shared_root(spark)
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 1) // BLOCK)
    rows = rows.withColumn("found", F.lit(None).cast(StructType.fromDDL(FOUND)))
    for block in range(blocks):
        if block:
            rows = rows.checkpoint()  # so that a task holds one block at a time
        passages = read_passages(items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toPandas())
        rows = rows.withColumn("found", _searcher(spark, passages)("text", "found"))
    return rows


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id, n_words, starts, ends, longest, items): where benchmark passages stand in each text.

    A passage is a window of ten consecutive words of an item, or a whole item of fewer
    words. Word number ``starts[i]`` is the first and ``ends[i]`` the first after a run of
    words that passages cover. ``longest`` is the length of the longest verbatim match in
    words and ``items`` lists the items found, by id as text. Null texts and texts without
    words have no words and match nothing, be it in documents or items. Items without id
    are searched for but not listed; repeated ids are listed once. Repeated documents and
    those without id keep a row each. An empty benchmark matches nothing.
    """
    rows = docs.select(F.col(id_col).alias("row"), F.col(text_col).alias("text"))
    return _search_all(rows, benchmark, item_col, item_text_col).select(F.col("row").alias(id_col), "found.*")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                        item_text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark passage (see ``find_passages``), with all their columns."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return _search_all(rows, benchmark, item_col, item_text_col).where("found.longest = 0").select("row.*")
