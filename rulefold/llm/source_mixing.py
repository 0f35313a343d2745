"""Sample a corpus so that its sources, languages and topics reach target shares of the tokens.

Iterative proportional fitting ("raking"): documents are summed up in cells, one for each
combination of source, language and topic. In turn each dimension's token weights are
scaled to its targets, until all three fit at once. The fitted weight of a cell over its
tokens says how much its documents are wanted. Cells are sampled in proportion to that, as
far as a stated share of all tokens stays. Where the proportion asks for more than a cell
has, the cell is kept whole, so a small cell that is wanted much doesn't thin out the others.
Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulefold.llm.sampling import BROADCAST_ROWS
from rulefold.session import shared_root

DIMENSIONS = ("source", "lang", "topic")
# a target share follows the present share to this power: common values shrink, rare ones grow
TEMPER = 0.9
# at least this share of all tokens stays
KEEP = 0.7
# fitting ends when no share is off by more than this, or when a round no longer brings it closer
TOLERANCE = 1e-4
# rounds between two looks at how well the shares fit
ROUNDS = 4
# up to this many cells stay in one partition
SMALL = 100_000

# what a text shows first decides its topic
TOPICS = (("licensing", r"(?i)licen[sc]e|copyright"), ("tabular", r" \| [^|\n]{1,80} \| "), ("contact", r"@[\w-]+\."))


def topic(text: Column) -> Column:
    """A coarse topic by keywords: licensing, tabular, contact or prose."""
    out = F.lit("prose")
    for name, pattern in reversed(TOPICS):
        out = F.when(text.rlike(pattern), name).otherwise(out)
    return out


def tempered_targets(cells: DataFrame, power: float = TEMPER) -> dict[str, DataFrame]:
    """For each dimension a table (value, target) of shares that sum to 1."""
    out = {}
    for name in DIMENSIONS:
        sums = cells.groupBy(name).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("pull"))
        total = sums.agg(F.sum("pull").alias("total"))
        out[name] = sums.join(F.broadcast(total)).select(name, (F.col("pull") / F.col("total")).alias("target"))
    return out


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """Cells (source, lang, topic, tokens) with ``weight``: shares whose sums fit the targets of each dimension.

    Values whose target is 0, null or missing get no weight. Targets that no weights can meet
    together (a source that has one language only, say) are met as closely as the rounds get.
    """
    fitted = cells.withColumn("weight", F.col("tokens").cast("double"))
    for name in DIMENSIONS:
        target = targets[name].select(name, F.col("target").cast("double").alias(f"{name}_target"))
        fitted = fitted.join(target, name, "left").fillna(0.0, [f"{name}_target"])
    if cells.count() <= SMALL:
        fitted = fitted.coalesce(1)  # few cells are fitted fastest in one place, without any shuffle
    fitted = fitted.checkpoint()
    closest = float("inf")
    while True:
        for _ in range(ROUNDS):
            off = F.lit(0.0)
            for name in DIMENSIONS:
                target = F.col(f"{name}_target")
                fitted = fitted.withColumn("share", F.sum("weight").over(Window.partitionBy(name)))
                off = F.greatest(off, F.abs(F.col("share") - target))
                fitted = fitted.select(*cells.columns, *[f"{n}_target" for n in DIMENSIONS],
                                       F.when(F.col("share") > 0, F.col("weight") * target / F.col("share"))
                                       .otherwise(0.0).alias("weight"), off.alias("off"))
                off = F.col("off")
        fitted = fitted.checkpoint()
        worst = fitted.agg(F.max("off")).first()[0] or 0.0
        if worst <= TOLERANCE or worst > 0.99 * closest:
            return fitted.select(*cells.columns, "weight")
        closest = worst


def keeping_factor(wanted: DataFrame, keep: float) -> float:
    """The factor c for which sampling cells (tokens, wanted) at the rates min(1, c * wanted) keeps the share ``keep``.

    It is never so small that no cell is kept whole. If the cells that are wanted at all
    hold less than that share, it keeps all of them whole.
    """
    sums = wanted.agg(F.max("wanted").alias("most"), F.sum("tokens").alias("tokens")).first()
    if not sums.most:
        return 1.0
    factor = 1 / sums.most
    while True:  # each turn finds more cells to be kept whole, or ends
        part = F.col("wanted") * F.lit(factor) < 1
        found = wanted.agg(F.sum(F.when(part, 0).otherwise(F.col("tokens"))).alias("whole"),
                           F.sum(F.when(part, F.col("wanted") * F.col("tokens"))).alias("rest")).first()
        if not found.rest:
            return factor
        needed = (keep * sums.tokens - found.whole) / found.rest
        if needed <= factor * (1 + 1e-9):
            return factor
        factor = needed


def mix_sources(docs: DataFrame, targets: dict[str, DataFrame] | None = None, id_col: str = "doc_id",
                text_col: str = "text", seed: int = 0, keep: float = KEEP) -> DataFrame:
    """All columns of ``docs`` and a struct ``mixing``: topic, tokens, probability and kept.

    Tokens are words, and at least the share ``keep`` of them is expected to stay: the more,
    the less the sample can follow the targets. Without ``targets`` the tempered shares of
    the corpus itself are used. Null sources and languages are values like any other, written ''. Null and empty
    texts have no tokens, no influence on shares, and the probability of their cell (1 if
    that has no tokens at all). Whether a row is kept depends on its id, or its text if it
    has none, so repeated rows share their fate. Documents that the targets leave out have
    probability 0. A column of ``docs`` named ``mixing`` is replaced. An empty table gives an
    empty result.
    """
    shared_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    keys = {"source": F.coalesce("source", F.lit("")), "lang": F.coalesce("lang", F.lit("")), "topic": topic(text)}
    facts = F.struct(*[c.alias(n) for n, c in keys.items()], F.regexp_count(text, F.lit(r"[^ \t-\r]+")).cast("bigint").alias("tokens"))
    cells = docs.select(facts.alias("f")).select("f.*").groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens"))
    cells = cells.where("tokens > 0").checkpoint()
    fitted = rake(cells, targets or {n: t.checkpoint() for n, t in tempered_targets(cells).items()})
    wanted = fitted.withColumn("wanted", F.col("weight") / F.col("tokens"))
    rate = F.least(F.lit(1.0), F.col("wanted") * F.lit(keeping_factor(wanted, keep)))
    rates = wanted.select(F.struct(*DIMENSIONS).alias("cell"), rate.alias("rate")).checkpoint()
    if rates.count() <= BROADCAST_ROWS:
        rates = F.broadcast(rates)

    key = F.coalesce(F.col(id_col).cast("string"), text)
    drawn = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) / float(1 << 53)
    mixed = docs.withColumn("mixing", facts)
    mixed = mixed.join(rates, F.struct(*[F.col("mixing")[n].alias(n) for n in DIMENSIONS]) == rates["cell"], "left")
    chance = F.coalesce(rates["rate"], F.lit(1.0))
    return mixed.withColumn("mixing", F.struct("mixing.topic", "mixing.tokens", chance.alias("probability"),
                                               (drawn < chance).alias("kept"))).drop(rates["cell"], rates["rate"])
