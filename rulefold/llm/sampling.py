"""Join documents with their labels, and draw bounded samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# a table of up to this many narrow rows is sent to every executor; a larger one is joined by shuffling
BROADCAST_ROWS = 2_000_000


def join_narrow(wide: DataFrame, narrow: DataFrame, on: list[str] | str) -> DataFrame:
    """Inner join that leaves the wide rows where they are as long as the narrow table is small."""
    small = narrow.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return wide.join(F.broadcast(narrow) if small else narrow, on)


def fold(id_col: str):
    """Fold 0 to 4 of a row, from the CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string")) % 5


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, id_col: str = "doc_id") -> DataFrame:
    """Documents with their labels for at most ``rows`` labelled ids, picked by the hash of the id."""
    picked = labels.where(F.col(id_col).isNotNull()).orderBy(F.xxhash64(id_col), id_col).limit(rows)
    return docs.join(F.broadcast(picked), id_col)
