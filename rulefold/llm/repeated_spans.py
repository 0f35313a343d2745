"""Remove passages that already stand earlier in the corpus, found by path compaction.

Every window of ``WINDOW`` consecutive words is an edge of a De Bruijn graph over
words. Writing each edge down would take far more room than the corpus, so edges
are kept as compacted paths. Consecutive windows that share their minimiser (the
``ANCHOR``-word sequence with the least hash in the window) form one path. Equal
windows have equal minimisers at equal distances, so a window occurs again only in
a path with the same anchor:

* An anchor that occurs once has no repeated window.
* If all paths of an anchor are equal, the path doesn't branch: each occurrence but
  the first is repeated as a whole.
* If an anchor has different paths, it branches there (the ends of a copied
  passage). Only the first occurrence of each different path is cut back into single
  windows, which are then compared one by one.

Most anchors occur once. So anchors alone are counted first, and a table of bits, one for
each value of an anchor's last digits, tells which paths may repeat. Only those are written
down and shuffled. The table has a largest size; where a corpus outgrows it, more paths
that occur once get through and are sorted out by the comparison.

Anchor and path (or window) hashes together identify a window with 128 bits. The
source coordinates (document, word position) say which occurrence is the first.
All grouping is by partial aggregation and joins, so a passage found in a third of
all documents is no burden to a single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulefold.llm.hashing import chunks, encoded, sequence_hashes, window_hashes, word_spans, words_of
from rulefold.session import drop_run_folder, shared_root, stored

WINDOW, ANCHOR = 20, 6
# bits of a table of keys: this many for each, in all at most 2^TABLE of them
PER_KEY, TABLE = 16, 27
# a place is start word * PLACE + number of windows of the path
PLACE = 32


def _minimisers(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all anchors, and for each window where its minimiser starts (the first of equal ones)."""
    anchors = window_hashes(words, ANCHOR)
    best, span = np.arange(len(anchors)), 1
    while span < WINDOW - ANCHOR + 1:
        step = min(span, WINDOW - ANCHOR + 1 - span)
        left, right = best[:-step], best[step:]
        best, span = np.where(anchors[left] <= anchors[right], left, right), span + step
    return anchors, best


def _bit_table(keys: DataFrame) -> np.ndarray:
    """The table of bits for some values of ``key``, as 64-bit words; its size is a power of two."""
    size = min(max((PER_KEY * keys.count()).bit_length(), 6), TABLE)
    words = keys.select(
        F.shiftright(F.col("key").bitwiseAND((1 << size) - 1), 6).alias("word"),
        F.expr("shiftleft(1L, cast(key & 63 as int))").alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    found, table = words.toArrow(), np.zeros(1 << (size - 6), np.int64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy()
    return table.view(np.uint64)


def _listed(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the table of bits has each key; it may have some that were never listed."""
    at = keys & np.uint64(64 * len(bits) - 1)
    return bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1) > 0


def _emit_paths(columns: list[str], sent=None, fronts=None):
    """Task that gives ``columns`` of all paths, or of those whose anchor is in the broadcast table ``sent``.

    With a table ``fronts`` of places it gives the single windows of the paths that start there instead.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in chunks(batch["text"]):
                words, bounds = words_of(texts)
                if len(words) < WINDOW:
                    continue
                anchors, chosen = _minimisers(words)
                owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
                starts = np.flatnonzero(owner[:len(chosen)] == owner[WINDOW - 1:])  # windows within one text
                turns = np.flatnonzero(np.diff(chosen[starts], prepend=-1))
                heads, counts = starts[turns], np.diff(turns, append=len(starts))
                if sent:
                    again = _listed(sent.value, anchors[chosen[heads]])
                    heads, counts = heads[again], counts[again]
                if fronts:
                    places = (heads - bounds[owner[heads]]) * PLACE + counts
                    tags = batch["tag"].to_numpy()[first + owner[heads]]
                    chief = _listed(fronts.value, (tags ^ places).view(np.uint64))
                    heads, counts = heads[chief], counts[chief]
                    heads = np.repeat(heads - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                    counts = np.ones(len(heads), np.int64)
                if not len(heads):
                    continue
                out = {"anchor": anchors[chosen[heads]].view(np.int64)}
                if len(columns) > 1:
                    out |= {"node": batch["node"].array.take(first + owner[heads]),
                            "place": (heads - bounds[owner[heads]]) * PLACE + counts,
                            "path": sequence_hashes(words, heads, heads + counts + WINDOW - 1).view(np.int64)}
                yield pd.DataFrame(out)[columns]
    return run


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text, places in zip(batch["text"], batch["places"]):
            data = encoded(text)
            starts, ends = word_spans(data)
            if places is None or not len(places):
                rows.append((text, len(starts), 0))
                continue
            places = np.asarray(places, dtype=np.int64)
            depth = np.zeros(len(starts) + 1, np.int64)
            np.add.at(depth, places // PLACE, 1)
            np.add.at(depth, places // PLACE + places % PLACE + WINDOW - 1, -1)
            covered = np.cumsum(depth[:-1]) > 0
            # keep the text between removed runs as it stands; a removed run ends where the next kept word starts
            turns = np.flatnonzero(np.diff(covered.astype(np.int8), prepend=0, append=0))
            pieces, at = [], 0
            for first, last in zip(turns[0::2], turns[1::2]):
                pieces.append(data[at:starts[first]])
                at = starts[last] if last < len(starts) else len(data)
            pieces.append(data[at:])
            rows.append((b"".join(pieces).decode("utf-8", "surrogatepass"), len(starts), int(covered.sum())))
        out = pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])
        out.insert(0, "node", batch["node"].array)
        yield out


def _repeats(found: DataFrame) -> DataFrame:
    """Occurrences of each (anchor, path) other than its first one."""
    first = found.groupBy("anchor", "path").agg(
        F.min(F.struct("node", "place")).alias("first"), F.count(F.lit(1)).alias("uses")).where("uses > 1")
    return (found.join(first.drop("uses"), ["anchor", "path"])
            .where(F.struct("node", "place") != F.col("first")).select("node", "place"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, n_words, n_removed): each text without the words that repeat an earlier passage.

    A word goes if it lies in a window of 20 consecutive words that also starts
    earlier, in a document with a smaller id or further up in the same one. Windows
    are judged on the input texts. Kept words keep the white space between them.
    Null texts stay null and have no words; texts of fewer than 20 words stay whole.
    Rows without id stay whole and are no source for others. Rows that repeat an id
    must repeat its text, and then all of them are cut alike. An empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    shared_root(spark)
    texts = docs.select(F.col(id_col).alias("node"), F.col(text_col).alias("text"))
    kind = texts.schema["node"].dataType.simpleString()
    layout, columns = f"node {kind}, place long, anchor long, path long", ["node", "place", "anchor", "path"]
    sources = texts.where("node is not null")
    again = (sources.mapInPandas(_emit_paths(["anchor"]), "anchor long").groupBy("anchor").agg(F.count(F.lit(1)).alias("uses"))
             .where("uses > 1").select(F.col("anchor").alias("key")).checkpoint())
    sent = spark.sparkContext.broadcast(_bit_table(again))
    paths, paths_at = stored(sources.mapInPandas(_emit_paths(columns, sent), layout), "repeated-spans")

    anchors = paths.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("uses"), F.min("path").alias("least"), F.max("path").alias("most"),
        F.min(F.struct("node", "place")).alias("first"))
    several = anchors.where("uses > 1").select("anchor", "first", (F.col("least") != F.col("most")).alias("branches"))
    branches = F.col("branches")
    repeated, repeated_at = stored(
        paths.join(several, "anchor").where(branches | (F.struct("node", "place") != F.col("first")))
        .select("node", "place", F.when(branches, F.col("anchor")).alias("anchor"), "path"), "repeated-spans")
    drop_run_folder(spark, paths_at)

    whole = repeated.where("anchor is null").select("node", "place")
    branching = repeated.where("anchor is not null")
    firsts = branching.groupBy("anchor", "path").agg(F.min(F.struct("node", "place")).alias("first"))
    tag = F.xxhash64("node")
    fronts, fronts_at = stored(firsts.select("first.*").select(tag.bitwiseXOR(F.col("place")).alias("key")), "repeated-spans")
    chief = spark.sparkContext.broadcast(_bit_table(fronts))
    windows, windows_at = stored(
        sources.withColumn("tag", tag).mapInPandas(_emit_paths(columns, sent, chief), layout), "repeated-spans")
    sent.destroy()
    chief.destroy()
    cuts = whole.unionByName(_repeats(branching)).unionByName(_repeats(windows))
    per_text, _ = stored(cuts.groupBy("node").agg(F.collect_list("place").alias("places")), "repeated-spans")
    for path in (repeated_at, fronts_at, windows_at):
        drop_run_folder(spark, path)
    out = texts.join(per_text, "node", "left").mapInPandas(
        _cut, f"node {kind}, text string, n_words long, n_removed long")
    return out.withColumnRenamed("node", id_col).withColumnRenamed("text", text_col)
