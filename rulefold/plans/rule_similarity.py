"""Relations between squashed rules, items and families.

* ``item_rule_clusters``: items of a family connected through shared bodies;
* ``family_merge_candidates``: families whose body sets overlap strongly;
* ``similar_rule_bodies``: near-duplicate bodies of one family.

None of them enumerates all pairs of a group. Family overlap is counted per
partition into a matrix bounded by the family dimension and summed; similar
bodies are found by an exact prefix-filtered set-similarity join.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulefold.operators.components import connected_components
from rulefold.plans.squashing import air_membership, air_body_summary


def item_rule_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Per family and item: the least item of its component of shared-body links and its size."""
    edges = air_membership(spark, folder).select("family", "item_number", "rule_id")
    labels = connected_components(edges, ["family"], "item_number", "rule_id")
    sizes = labels.groupBy("family", "label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, ["family", "label"]).select(
        "family", "item_number", F.col("label").alias("cluster"), "cluster_size")


def _pair_counts(pdfs):
    """Per partition: co-occurrence counts of families over the bodies it holds."""
    for pdf in pdfs:
        if pdf.empty:
            continue
        names = sorted({f for fams in pdf["families"] for f in fams})
        index = {f: i for i, f in enumerate(names)}
        counts = np.zeros((len(names), len(names)), dtype=np.int64)
        for fams in pdf["families"]:
            idx = np.fromiter((index[f] for f in fams), dtype=np.int64)
            counts[np.ix_(idx, idx)] += 1
        a, b = np.nonzero(np.triu(counts, k=1))
        yield pd.DataFrame({"family_a": [names[i] for i in a], "family_b": [names[j] for j in b],
                            "shared": counts[a, b]})


def family_merge_candidates(spark: SparkSession, folder: str, min_jaccard: float = 0.5) -> DataFrame:
    """Family pairs whose distinct body sets have Jaccard similarity of at least ``min_jaccard``.

    Bodies are grouped across families once; each partition then adds up, for
    its bodies, which families hold them together, in a local matrix whose
    size is bounded by the number of families, and only the non-zero counts
    leave the partition.
    """
    bodies = air_body_summary(spark, folder, bodies=False).select("family", "body_id")
    sizes = bodies.groupBy("family").agg(F.count(F.lit(1)).alias("bodies"))
    per_body = (bodies.groupBy("body_id").agg(F.array_sort(F.collect_set("family")).alias("families"))
                .where(F.size("families") >= 2).select("families"))
    shared = (per_body.mapInPandas(_pair_counts, "family_a string, family_b string, shared bigint")
              .groupBy("family_a", "family_b").agg(F.sum("shared").cast("bigint").alias("shared")))
    sa = sizes.select(F.col("family").alias("family_a"), F.col("bodies").alias("_na"))
    sb = sizes.select(F.col("family").alias("family_b"), F.col("bodies").alias("_nb"))
    scored = shared.join(sa, "family_a").join(sb, "family_b").withColumn(
        "jaccard", F.col("shared") / (F.col("_na") + F.col("_nb") - F.col("shared")))
    return scored.where(F.col("jaccard") >= min_jaccard).select("family_a", "family_b", "shared", "jaccard")


def similar_rule_bodies(spark: SparkSession, folder: str, min_jaccard: float = 0.8) -> DataFrame:
    """Pairs of bodies of one family whose distinct line sets have Jaccard similarity >= ``min_jaccard``.

    Exact prefix filtering: lines are ordered rarest first within the family;
    two sets with Jaccard >= t always share one of the first
    ``n - ceil(t * n) + 1`` lines of each (n the set size), so candidate pairs
    come only from those prefix lines, sets whose sizes differ by more than
    the threshold allows are skipped, and every candidate is verified exactly.
    """
    t = min_jaccard
    summary = air_body_summary(spark, folder).select(
        "family", "rule_id", F.array_distinct("body").alias("lines"))
    summary = summary.withColumn("n", F.size("lines")).checkpoint()
    freq = (summary.select("family", F.explode("lines").alias("line"))
            .groupBy("family", "line").agg(F.count(F.lit(1)).alias("freq")))
    tokens = (summary.select("family", "rule_id", "n", F.explode("lines").alias("line"))
              .join(freq, ["family", "line"]))
    ordered = tokens.groupBy("family", "rule_id", "n").agg(
        F.array_sort(F.collect_list(F.struct("freq", F.xxhash64("line").alias("h"), "line"))).alias("_sorted"))
    prefix_len = (F.col("n") - F.ceil(F.col("n") * F.lit(t)) + 1).cast("int")
    prefixes = ordered.select("family", "rule_id", "n",
                              F.explode(F.slice("_sorted", F.lit(1), prefix_len)).alias("_tok")).select(
        "family", "rule_id", "n", F.col("_tok")["line"].alias("line"))
    a = prefixes.select("family", "line", F.col("rule_id").alias("rule_id_a"), F.col("n").alias("n_a"))
    b = prefixes.select("family", "line", F.col("rule_id").alias("rule_id_b"), F.col("n").alias("n_b"))
    candidates = (a.join(b, ["family", "line"])
                  .where((F.col("rule_id_a") < F.col("rule_id_b"))
                         & (F.col("n_b") >= F.col("n_a") * t) & (F.col("n_a") >= F.col("n_b") * t))
                  .select("family", "rule_id_a", "rule_id_b").distinct())
    la = summary.select("family", F.col("rule_id").alias("rule_id_a"), F.col("lines").alias("_la"))
    lb = summary.select("family", F.col("rule_id").alias("rule_id_b"), F.col("lines").alias("_lb"))
    verified = (candidates.join(la, ["family", "rule_id_a"]).join(lb, ["family", "rule_id_b"])
                .withColumn("jaccard", F.size(F.array_intersect("_la", "_lb"))
                            / F.size(F.array_union("_la", "_lb"))))
    # a ratio equal to the threshold may land one ulp below it
    return verified.where(F.col("jaccard") >= t - 1e-12).select("family", "rule_id_a", "rule_id_b", "jaccard")

