"""Near-duplicate documents: similarity sketches, banding and exact verification.

1. Each document becomes its set of distinct five-word shingles. Documents with
   equal sets form one class, and only its smallest id goes on, so thousands of
   exact copies cost no more than one text.
2. A sketch of ``BANDS * ROWS`` bins describes a set. In each round every shingle
   is hashed to one bin, and a bin keeps the least value of the first round that
   reached it. Bins still empty after as many rounds as there are bins get one
   round each that hashes all shingles into them. So every bin fills, and two
   sketches agree in a share of bins that concentrates around the similarity.
3. Documents that agree in all bins of a band are candidates. Two documents at the
   least similarity share no band with probability below 1e-4; it falls quickly
   above that.
4. In each group of candidates one member, the hub, is compared with all others: the one
   with the most candidates, as the text that the others were copied from has. Two
   others can still be linked to each other in two ways only. Either they share a shingle
   that the hub lacks: members that do form the next groups. Or all that they share is in
   the hub, and then each one's overlap with the hub bounds their similarity: only
   members that can reach the limit form a next group. So a large group of copies takes
   a number of comparisons near its size, and no link is lost. Groups within one
   component are settled. Once few pairs are left they are all compared at once. Nothing
   is capped, and comparisons use the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from rulefold.llm.hashing import chunks, encoded, mix, window_hashes, words_of
from rulefold.operators.components import connected_components
from rulefold.session import brief_shuffles, shared_root, shuffled

BANDS, ROWS = 38, 5
WORDS, PERCENT = 5, 75
_TURN = np.uint64(0xD1B54A32D192ED03)
# all pairs that are left are compared at once when they are no more than this many for each text
PAIRS_PER_TEXT = 1


def shingle_sets(texts: list[bytes], words: int = WORDS) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles; A-Z count as a-z, shorter texts are one shingle."""
    hashes, bounds = words_of([t.lower() for t in texts])
    windows = window_hashes(hashes, words)
    out = []
    for first, last in zip(bounds[:-1], bounds[1:]):
        if last - first < words:
            found = window_hashes(hashes[first:last], last - first)[:last - first]
        else:
            found = np.sort(windows[first:last - words + 1])
            found = found[np.concatenate(([True], found[1:] != found[:-1]))]
        out.append(found)
    return out


def sketches(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """One row of ``bins`` values for each non-empty set of hashes."""
    items, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, empty = np.zeros(len(sets) * bins, np.uint64), np.ones(len(sets) * bins, dtype=bool)
    low = np.uint64((1 << 36) - 1)
    for turn in range(2 * bins):
        drawn = mix(items + np.array([turn + 1], np.uint64) * _TURN)
        if turn < bins:
            bin_of = ((drawn >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
        else:
            bin_of = turn - bins  # this bin gets all hashes of the sets that still lack it
        place = owners * bins + bin_of
        drawn, place = drawn[empty[place]], place[empty[place]]
        # the earliest turn wins a bin, then the least value
        order = np.sort((place.astype(np.uint64) << np.uint64(36)) | (mix(drawn) & low))
        place = (order >> np.uint64(36)).astype(np.int64)
        leads = np.concatenate(([True], place[1:] != place[:-1]))[:len(place)]
        values[place[leads]] = (order[leads] & low) | np.uint64(turn << 40)
        empty[place[leads]] = False
        going = empty.reshape(-1, bins).any(axis=1)[owners]
        if not going.any():
            break
        items, owners = items[going], owners[going]
    return values.reshape(-1, bins)


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    factors = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)).reshape(BANDS, ROWS) | np.uint64(1)
    for batch in batches:
        for first, texts in chunks(batch["text"]):
            sets = shingle_sets(texts)
            sizes = np.array([len(s) for s in sets])
            out = pd.DataFrame({"node": batch["node"].array[first:first + len(texts)], "n_shingles": sizes})
            full = np.flatnonzero(sizes)
            prints, bands = np.zeros((2, len(sets)), np.int64), np.full(len(sets), None)
            if len(full):
                found = [sets[i] for i in full]
                starts = np.cumsum([0] + [len(s) for s in found[:-1]])
                items = np.concatenate(found)
                for k in range(2):
                    items = mix(items + _TURN)
                    prints[k, full] = np.add.reduceat(items, starts).view(np.int64)
                keys = mix((sketches(found, BANDS * ROWS).reshape(-1, BANDS, ROWS) * factors).sum(axis=2))
                bands[full] = list(keys.view(np.int64))
            yield out.assign(print_a=prints[0], print_b=prints[1], bands=bands)


@F.pandas_udf(StructType([StructField(c, LongType()) for c in ("n", "other_n", "both")]
                         + [StructField("beyond", ArrayType(LongType()))]))
def _overlap(text: pd.Series, other_text: pd.Series) -> pd.DataFrame:
    """Sizes of two shingle sets and of their intersection, and the first one's shingles that the other lacks."""
    last_text, last_set = None, None
    out = []
    for a, b in zip(text, other_text):
        if b != last_text:
            last_text, last_set = b, shingle_sets([encoded(b)])[0]
        found = shingle_sets([encoded(a)])[0]
        shared = np.isin(found, last_set, assume_unique=True)
        out.append((len(found), len(last_set), int(shared.sum()), found[~shared].view(np.int64)))
    return pd.DataFrame(out, columns=["n", "other_n", "both", "beyond"])


def _merge(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Labels (node, label) after the components that ``links`` (label, other_label) connect became one."""
    ends = links.select(F.col("label").alias("group"), F.explode(F.array("label", "other_label")).alias("node"))
    merged = connected_components(ends, [], "node", "group").select(
        F.col("node").alias("label"), F.col("label").alias("merged"))
    return labels.join(shuffled(merged), "label", "left").select("node", F.coalesce("merged", "label").alias("label"))


def _unsettled(groups: DataFrame) -> DataFrame:
    """Groups (key, node, n, rank, label) that span several components, one for each set of members."""
    members = F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("members")
    spans = groups.groupBy("key").agg(F.min("label").alias("least"), F.max("label").alias("most"), members)
    keys = spans.where("least != most").groupBy("members").agg(F.min("key").alias("key"))
    return groups.join(shuffled(keys.select("key")), "key", "left_semi")


def _hub_pairs(groups: DataFrame) -> DataFrame:
    """Every member of a group with the group's hub, the member of the highest rank."""
    hubs = (groups.groupBy("key").agg(F.max_by(F.struct("node", "label"), F.struct("rank", "node")).alias("hub"))
            .select("key", F.col("hub.node").alias("other_node"), F.col("hub.label").alias("other_label")))
    return groups.join(shuffled(hubs), "key").where("node != other_node")


def _all_pairs(groups: DataFrame, spans: DataFrame) -> DataFrame:
    """Pairs of members in different components whose sizes allow a link."""
    other = groups.select("key", *[F.col(c).alias("other_" + c) for c in ("node", "n", "label")])
    # members of a group's main component needn't meet each other
    apart = groups.join(shuffled(spans.select("key", "main")), "key").where("label != main")
    return apart.join(shuffled(other), "key").where("label != other_label and (other_label = main or node > other_node)").where(
        100 * F.least("n", "other_n") >= PERCENT * F.greatest("n", "other_n"))


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs with the overlap of their full shingle sets and whether that links them."""
    others = texts.select(F.col("node").alias("other_node"), F.col("text").alias("other_text"))
    return (pairs.select("node", "label", "other_node", "other_label").distinct()
            .join(shuffled(texts), "node").join(shuffled(others), "other_node")
            .select("node", "label", "other_node", "other_label", _overlap("text", "other_text").alias("overlap"))
            .select("node", "label", "other_node", "other_label", "overlap.*")
            .withColumn("linked", F.expr(f"100 * both >= {PERCENT} * (n + other_n - both)")))


def _next_groups(compared: DataFrame, labels: DataFrame, ranks: DataFrame) -> DataFrame:
    """Groups (key, node, n, rank, label) of members that may be linked although their hub did not link them."""
    members = compared.drop("label").join(shuffled(labels), "node").join(shuffled(ranks), "node")
    # two members whose overlap lies within the hub can share no more than each shares with it, so a
    # member's partner has at most ``reach`` shingles
    members = members.withColumn("reach", F.expr(f"(100 + {PERCENT}) * both / {PERCENT} - n"))
    hubs = members.groupBy("other_node").agg(
        F.min("label").alias("least"), F.max("label").alias("most"), F.min("n").alias("smallest"),
        F.min(F.expr("if(linked, null, n)")).alias("smallest_apart"),
        F.max(F.expr("if(linked, null, both)")).alias("both_apart"),
        F.max(F.expr("if(linked, null, reach)")).alias("reach_apart")).where("least != most")
    members = members.join(shuffled(hubs.drop("least", "most")), "other_node")
    within = members.where("if(linked, n <= reach_apart and reach >= smallest_apart, reach >= smallest)")

    # others must share at least ``needed`` shingles beyond the hub, so one of them is among the rarest of each
    members = members.withColumn("needed", F.expr(
        f"ceil({PERCENT} * (n + greatest(if(linked, smallest_apart, smallest), {PERCENT} * n / 100)) / (100 + {PERCENT})"
        " - if(linked, least(both, both_apart), both) - 1e-6)"))
    beyond = members.where("needed <= size(beyond)").select(
        "other_node", "node", "n", "rank", "label", F.greatest("needed", F.lit(1)).alias("needed"),
        F.xxhash64("beyond").alias("text"), F.explode("beyond").alias("shingle")
    ).withColumn("key", F.xxhash64("other_node", "shingle"))
    uses = beyond.groupBy("key").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1")
    member = Window.partitionBy("other_node", "node", "text")
    beyond = (beyond.join(shuffled(uses), "key").withColumn("place", F.dense_rank().over(member.orderBy("uses", "key")))
              .withColumn("shared", F.count(F.lit(1)).over(member)).where("place <= shared - needed + 1"))
    return within.select(F.xxhash64("other_node").alias("key"), "node", "n", "rank", "label").unionByName(
        beyond.select("key", "node", "n", "rank", "label"))


def _grouped(texts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """For texts (node, text): their descriptions, the classes of equal shingle sets, and each class's label."""
    kind = texts.schema["node"].dataType.simpleString()
    described = texts.mapInPandas(
        _describe, f"node {kind}, n_shingles long, print_a long, print_b long, bands array<bigint>").checkpoint()
    classes = (described.where("n_shingles > 0 and node is not null").groupBy("print_a", "print_b")
               .agg(F.min(F.struct("node", "n_shingles", "bands")).alias("first"))
               .select("print_a", "print_b", "first.*").checkpoint())
    labels = classes.select("node", F.col("node").alias("label")).distinct()
    few = PAIRS_PER_TEXT * classes.count()
    groups = _unsettled(classes.select(F.explode("bands").alias("key"), "node", F.col("n_shingles").alias("n"),
                                       F.col("node").alias("label"))).checkpoint()
    texts = texts.join(shuffled(groups.select("node").distinct()), "node", "left_semi").checkpoint()
    # ranks stay as they are, so a hub's next groups hold lower ranks only and the rounds end
    sizes = groups.groupBy("key").agg(F.count(F.lit(1)).alias("size"))
    ranks = groups.join(shuffled(sizes), "key").groupBy("node").agg(F.sum("size").alias("rank")).checkpoint()
    groups = groups.join(shuffled(ranks), "node")
    while True:
        spans = (groups.groupBy("key", "label").agg(F.count(F.lit(1)).cast("double").alias("size")).groupBy("key")
                 .agg(F.max_by("label", "size").alias("main"), F.sum("size").alias("size"),
                      F.sum(F.col("size") * F.col("size")).alias("settled")).checkpoint())
        pairs_left = spans.agg(F.sum(F.expr("size * size - settled")) / 2).first()[0]
        if not pairs_left:
            break
        last = pairs_left <= few
        compared = _compared(_all_pairs(groups, spans) if last else _hub_pairs(groups), texts)
        compared = (compared.where("linked").drop("beyond") if last else compared).checkpoint()
        links = compared.where("linked and label != other_label").select("label", "other_label").distinct()
        if not links.isEmpty():
            labels = _merge(labels, links).checkpoint()
        if last:
            break
        groups = _unsettled(_next_groups(compared, labels, ranks)).checkpoint()
    return described, classes, labels


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept): the group of near copies that each row belongs to.

    Documents are linked if their sets of distinct five-word shingles have a
    Jaccard similarity of 0.75 or more; components follow links transitively.
    ``component_id`` is the smallest id of the component and ``kept`` marks that
    document. A text of fewer than five words is one shingle. Null texts and texts
    without words have no shingles and stand alone. Rows that repeat an id count as
    one document with several texts. A row without id is returned with a null
    component and kept. An empty table gives an empty result.
    """
    shared_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("node"), F.col(text_col).alias("text"))
    with brief_shuffles(docs.sparkSession):
        described, classes, labels = _grouped(texts)
    found = classes.select("node", "print_a", "print_b").join(shuffled(labels), "node").drop("node")
    out = described.drop("bands").join(shuffled(found), ["print_a", "print_b"], "left").withColumn(
        "component_id", F.when(F.col("node").isNotNull(), F.coalesce("label", "node")))
    return out.select(F.col("node").alias(id_col), "n_shingles", "component_id",
                      F.coalesce(F.col("node") == F.col("component_id"), F.lit(True)).alias("kept"))
