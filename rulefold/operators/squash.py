"""Rule squashing: collapse repeated multi-line rules into distinct bodies.

A *rule line* is a rules row joined to its matching values rows. A *rule
instance* is all lines of one rule of one item (plus the logic type in AIR).
Its *body* is its ordered list of lines, each line the list of its body cells
as text. Squashing groups instances by (family, body) and reports every
distinct body once, with who uses it.

Plan shape (one job for all families):

    rules FULL JOIN values (null-safe key)      exchange on the join key
      -> groupBy(instance key)                  exchange on the instance key
      -> join item families                     exchange on item (AQE splits a hot item)
      -> instance ordinal per family            range slices, no single-task window
      -> groupBy(family, body id)               partial aggregation before the exchange
      -> join bodies, posexplode(body)          one output row per body line

Only keys go through the family join, the numbering and the grouping: a body is
known by a 128-bit digest of its cells, and its text joins once the distinct
bodies are found. Lines are arrays of cells, so a ';' or '|' inside a cell can
never merge or split lines.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulefold.functions.cells import seq_number, text_or_empty
from rulefold.layouts import RuleLayout
from rulefold.operators.ordinal import number_within
from rulefold.session import shared_root


def rule_lines(rules: DataFrame, values: DataFrame | None, layout: RuleLayout) -> DataFrame:
    """Join rules to values on the layout's key, null matching null.

    ``seq`` is compared as its integer value. Unmatched rows on either side
    stay and repeated keys multiply. Returns the key columns (``seq`` as
    bigint), the layout's cells and ``rules_line_no`` / ``values_line_no``,
    which order the lines of an instance.
    """
    def keyed(df: DataFrame, prefix: str) -> list:
        return [(seq_number("seq") if k == "seq" else F.col(k)).alias(prefix + k)
                for k in layout.join_key]

    r = rules.select(*keyed(rules, "r_"), *layout.rules_cells,
                     F.col("line_no").alias("rules_line_no"))
    if values is None:
        return r.select(*[F.col("r_" + k).alias(k) for k in layout.join_key],
                        *layout.rules_cells,
                        *[F.lit(None).cast("string").alias(c) for c in layout.values_cells],
                        "rules_line_no",
                        F.lit(None).cast("bigint").alias("values_line_no"))
    v = values.select(*keyed(values, "v_"), *layout.values_cells,
                      F.col("line_no").alias("values_line_no"))
    cond = reduce(lambda a, b: a & b,
                  [F.col("r_" + k).eqNullSafe(F.col("v_" + k)) for k in layout.join_key])
    joined = r.join(v, cond, "full")
    return joined.select(
        *[F.coalesce(F.col("r_" + k), F.col("v_" + k)).alias(k) for k in layout.join_key],
        *layout.rules_cells, *layout.values_cells, "rules_line_no", "values_line_no")


def placeable(lines: DataFrame, layout: RuleLayout) -> DataFrame:
    """Lines whose instance key is complete; the others cannot be squashed."""
    return lines.where(reduce(lambda a, b: a & b,
                              [F.col(k).isNotNull() for k in layout.instance_key]))


def body_line(layout: RuleLayout):
    """One body line: the layout's cells as text, null as '', seq as integer text."""
    return F.array(*[text_or_empty(F.col(c)) for c in layout.body_cells])


def rule_instances(lines: DataFrame, layout: RuleLayout) -> DataFrame:
    """One row per instance: instance key, ``lines`` (count) and ``body``.

    Lines are ordered by rules line_no (values-only lines last), then values
    line_no. An instance is small (tens of lines), so collecting its lines
    into one array is bounded.
    """
    ordered = F.struct(
        F.col("rules_line_no").isNull().alias("values_only"),
        F.col("rules_line_no"), F.col("values_line_no"),
        body_line(layout).alias("cells"))
    return (placeable(lines, layout)
            .groupBy(*layout.instance_key)
            .agg(F.array_sort(F.collect_list(ordered)).alias("_ordered"),
                 F.count(F.lit(1)).cast("int").alias("lines"))
            .select(*layout.instance_key, "lines",
                    F.transform("_ordered", lambda x: x["cells"]).alias("body")))


def with_body_id(instances: DataFrame) -> DataFrame:
    """Add ``body_id``, two hashes of the body's cells; all lines have the same number of cells."""
    return instances.withColumn("body_id", F.struct(
        F.xxhash64("body").alias("a"), F.xxhash64(F.lit("body"), "body").alias("b")))


def with_bodies(rows: DataFrame, instances: DataFrame) -> DataFrame:
    """Join the ``body`` of each ``body_id`` from ``instances`` that hold both."""
    return rows.join(instances.groupBy("body_id").agg(F.first("body").alias("body")), "body_id")


def item_family_pairs(item_families: DataFrame) -> DataFrame:
    """Distinct (item_number, family) pairs, exact text; repeated rows add nothing."""
    return (item_families
            .where(F.col("item_number").isNotNull() & F.col("configured_family").isNotNull())
            .select("item_number", F.col("configured_family").alias("family"))
            .distinct())


def family_instances(instances: DataFrame, item_families: DataFrame, layout: RuleLayout) -> DataFrame:
    """Give each instance to every family of its item and number it in its family.

    ``ordinal`` is the 0-based rank of the instance by its instance key
    (item number in code point order first) within the family.
    """
    with_family = instances.join(item_family_pairs(item_families), "item_number", "inner")
    return number_within(with_family, ["family"], list(layout.instance_key), name="ordinal")


def squash_instances(rules: DataFrame, values: DataFrame | None, item_families: DataFrame, layout: RuleLayout,
                     bodies: bool = False) -> tuple[DataFrame, DataFrame]:
    """Numbered family instances without their bodies, and the instances before they met their families.

    The latter hold the bodies too if ``bodies`` is set, as ``with_bodies`` needs them.
    """
    built = rule_instances(rule_lines(rules, values, layout), layout)
    return number_instances(built, item_families, layout, bodies)


def number_instances(built: DataFrame, item_families: DataFrame, layout: RuleLayout,
                     bodies: bool = False) -> tuple[DataFrame, DataFrame]:
    """``squash_instances`` for rule instances that are built already."""
    found = with_body_id(built)
    if bodies:
        shared_root(found.sparkSession)
        found = found.checkpoint()  # read once for its keys and once for its bodies
    return family_instances(found.drop("body"), item_families, layout), found


def body_summary(instances: DataFrame, with_lists: bool = True) -> DataFrame:
    """One row per distinct (family, body_id).

    rule_id is the least ordinal of the body's instances and first_part that
    instance's item; number_of_appearances counts instances. With
    ``with_lists`` also rule_numbers (every instance's rule number in ordinal
    order, repeats kept) and part_numbers (distinct items ascending). The
    lists grow with a body's use; ``membership`` is the form that does not.
    """
    aggs = [F.min("ordinal").alias("rule_id"),
            F.min_by("item_number", "ordinal").alias("first_part"),
            F.count(F.lit(1)).alias("number_of_appearances"),
            F.first("lines").alias("lines")]
    if with_lists:
        aggs += [
            F.array_sort(F.collect_list(F.struct("ordinal", "rule_no"))).alias("_numbers"),
            F.array_sort(F.collect_set("item_number")).alias("_parts"),
        ]
    summary = instances.groupBy("family", "body_id").agg(*aggs)
    if with_lists:
        summary = (summary
                   .withColumn("rule_numbers", F.array_join(
                       F.transform("_numbers", lambda x: x["rule_no"].cast("string")), ","))
                   .withColumn("part_numbers", F.array_join("_parts", ","))
                   .drop("_numbers", "_parts"))
    return summary


def expand_bodies(summary: DataFrame, layout: RuleLayout) -> DataFrame:
    """One row per line of each body: ``line`` is its 1-based position."""
    exploded = summary.select("*", F.posexplode("body").alias("_pos", "_cells"))
    cells = []
    for i, c in enumerate(layout.body_cells):
        cell = F.col("_cells")[i]
        cells.append((cell.try_cast("bigint") if c == "seq" else cell).alias(c))
    return exploded.select("family", "rule_id", (F.col("_pos") + 1).cast("int").alias("line"),
                           *cells, *[c for c in exploded.columns
                                     if c not in ("family", "rule_id", "body", "body_id", "_pos", "_cells")])


def squash(rules: DataFrame, values: DataFrame | None, item_families: DataFrame,
           layout: RuleLayout) -> DataFrame:
    """Distinct rule bodies per family, one row per body line, with who uses each."""
    return squash_bodies(rule_instances(rule_lines(rules, values, layout), layout), item_families, layout)


def squash_bodies(built: DataFrame, item_families: DataFrame, layout: RuleLayout) -> DataFrame:
    """``squash`` for rule instances that are built already."""
    instances, found = number_instances(built, item_families, layout, bodies=True)
    out = expand_bodies(with_bodies(body_summary(instances), found), layout)
    return out.select("family", "rule_id", "line", *layout.body_cells, *layout.list_columns)


def membership(instances: DataFrame) -> DataFrame:
    """Map every instance to its body's rule_id and instance count.

    Row count equals the instance count, whatever the popularity of a body, so
    this is the form of the item lists that scales.
    """
    summary = body_summary(instances, with_lists=False).select(
        "family", "body_id", "rule_id", "number_of_appearances")
    return instances.join(summary, ["family", "body_id"], "inner")


def frequency_rank(summary: DataFrame) -> DataFrame:
    """0-based rank of each body in its family by falling use, ties by rule_id."""
    return number_within(summary, ["family"],
                         [F.col("number_of_appearances").desc(), F.col("rule_id")],
                         name="frequency_rank")


def within_families(layout: RuleLayout, *more: str) -> RuleLayout:
    """The layout for rows that already carry their ``family`` (rows read from family workbooks).

    The family and the columns ``more`` join the instance and join keys, so a
    values row only meets rule lines of its own family's sheet and instances
    never mix families.
    """
    keys = ("family", *more)
    return replace(layout, instance_key=(*keys, *layout.instance_key), join_key=(*keys, *layout.join_key))


def squash_family_rows(rules: DataFrame, values: DataFrame | None, layout: RuleLayout) -> DataFrame:
    """Squash rule and value rows that carry a ``family`` column; the same output as ``squash``."""
    keyed = within_families(layout)
    shared_root(rules.sparkSession)
    found = with_body_id(rule_instances(rule_lines(rules, values, keyed), keyed)).checkpoint()
    numbered = number_within(found.drop("body"), ["family"], list(layout.instance_key), name="ordinal")
    out = expand_bodies(with_bodies(body_summary(numbered), found), layout)
    return out.select("family", "rule_id", "line", *layout.body_cells, *layout.list_columns)
