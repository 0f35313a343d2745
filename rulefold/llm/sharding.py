"""Assign records to shards by weighted rendezvous hashing.

Every shard draws a number for every key, and the shard with the best draw takes the
record. A new shard can only win records over, so growing from n to n + 1 shards moves
about one record in n + 1, all of them into the new shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulefold.operators.ordinal import number_within


def rendezvous(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) of a key; a shard's share of keys is in proportion to its weight."""
    def draw(shard: Column) -> Column:
        even = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + 0.5) / float(1 << 53)
        weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), shard + 1)
        return F.struct((-F.ln(even) / weight).alias("wait"), shard.alias("shard"))
    return F.array_min(F.transform(F.sequence(F.lit(0), F.lit(len(weights) - 1)), draw))["shard"]


def assign_shards(records: DataFrame, weights: Sequence[float], id_col: str = "doc_id",
                  text_col: str = "text", grown_by: float = 1.0) -> DataFrame:
    """(id, size, text_crc32, shard, slot, grown_shard) for each record.

    ``size`` is the text's UTF-8 length plus 16 bytes of overhead, ``slot`` the record's
    gapless position in its shard in id order, and ``grown_shard`` its shard if one more
    of weight ``grown_by`` joined. Null texts have the size and check sum of an empty
    one. Repeated ids share a shard and have slots of their own. Rows without id are
    spread by their text. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.coalesce(F.col(id_col).cast("string"), F.concat(F.lit("text:"), text))
    rows = records.select(
        F.col(id_col), (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        rendezvous(key, weights).alias("shard"), rendezvous(key, [*weights, grown_by]).alias("grown_shard"))
    numbered = number_within(rows, ["shard"], [id_col, "text_crc32"], "slot")
    return numbered.select(id_col, "size", "text_crc32", "shard", "slot", "grown_shard")
