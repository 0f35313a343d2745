"""Pack tokenised examples into training sequences, by vector bin packing.

A sequence has three limits: tokens, segments (pieces of examples) and loss-bearing
tokens. An open sequence takes the piece whose needs have the largest dot product with
what is left of the three limits. When no piece fits as a whole, the best one is cut to
fill the sequence, and its rest stays for another. Each task packs the rows it reads and
keeps a bounded number of pieces in memory, so nothing is shuffled. What remains at a
task's end goes into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
import re
import sys
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulefold.llm.hashing import encoded

LENGTH, SEGMENTS = 4096, 256
END = 2  # id that ends an example
# pieces that a task holds while it packs, and words whose ids it remembers
OPEN_PIECES, KNOWN_WORDS = 2048, 800_000
TEXTS = 200  # texts taken from a batch at a time
# the tokenizer lowers case and parts letters from punctuation; done first, fewer different words are left
_AFTER_LETTER = re.compile(rb"(?<=[a-z])([!-&(-/:-@\[-`{-~])")
LAYOUT = ("start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def _little_endian(ids: list[int]) -> bytes:
    numbers = array("I", ids)
    if sys.byteorder == "big":
        numbers.byteswap()
    return numbers.tobytes()


class WordTokenizer:
    """Ids of a tokenizer that drops white space, so that each word's ids depend on the word alone."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}

    def ids(self, text: str | None) -> bytes:
        """The text's ids as little-endian 32-bit numbers."""
        data = encoded(text)
        if b"<|" not in data:  # a special token's text is one unit
            data = _AFTER_LETTER.sub(rb" \1", data.lower())
        words = data.split()
        new = [w for w in set(words) if w not in self.known]
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known = {}
            new = list(set(words))
        found = self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in new], add_special_tokens=False)
        self.known.update((w, _little_endian(e.ids)) for w, e in zip(new, found))
        return b"".join([self.known[w] for w in words])


@cache
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker process, as they meet the same words."""
    return WordTokenizer(path)


class Packer:
    """Places pieces in sequences; ``rows`` collects (example, start, length, crc, tokens, sequence, offset)."""

    def __init__(self, length: int, segments: int, loss: int, sequence: int):
        self.length, self.limits, self.sequence = length, np.array([length, segments, loss], float), sequence
        self.rows: list[tuple] = []
        self.pieces: list[tuple] = []  # (example, start, ids, loss of each id or None, tokens of the example)

    def add(self, example, ids: bytes, loss: np.ndarray | None = None) -> None:
        tokens = len(ids) // 4
        for start in range(0, tokens, self.length):
            part = ids[4 * start:4 * (start + self.length)]
            self.pieces.append((example, start, part, None if loss is None else loss[start:start + self.length], tokens))

    def _need(self, piece: tuple) -> tuple:
        n = len(piece[2]) // 4
        return n, 1, n if piece[3] is None else int(piece[3].sum())

    def pack(self, last: bool) -> None:
        """Fill sequences until only half the open pieces are left, or none if these are the last."""
        needs = np.array([self._need(p) for p in self.pieces], float).reshape(-1, 3)
        shares = needs / self.limits
        free = np.ones(len(needs), dtype=bool)
        left = int(needs[:, 0].sum())
        while left and (last or (free.sum() > OPEN_PIECES // 2 and left >= self.length)):
            capacity = self.length if left >= self.length else 1 << (left.bit_length() - 1)
            room, offset = np.minimum(self.limits, (capacity, np.inf, np.inf)), 0
            while room.min() > 0 and free.any():
                value = shares @ (room / self.limits)
                fits = free & (needs <= room).all(axis=1)
                best = int(np.where(fits if fits.any() else free, value, -1).argmax())
                example, start, ids, loss, tokens = self.pieces[best]
                n = len(ids) // 4
                if not fits[best]:
                    n = int(min(n, room[0]))
                    if loss is not None:
                        n = int(min(n, np.searchsorted(np.cumsum(loss), room[2], side="right")))
                    if n == 0:
                        break
                part = ids[:4 * n]
                self.rows.append((example, start, n, zlib.crc32(part), tokens, self.sequence, offset))
                used = self._need((example, start, part, None if loss is None else loss[:n], tokens))
                room, offset, left = room - used, offset + n, left - n
                self.pieces[best] = (example, start + n, ids[4 * n:], None if loss is None else loss[n:], tokens)
                needs[best] = self._need(self.pieces[best])
                shares[best] = needs[best] / self.limits
                free[best] = needs[best, 0] > 0
            self.sequence += 1
        self.pieces = [p for p, more in zip(self.pieces, free) if more]


def pack(examples: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
         prompt_col: str | None = None, length: int = LENGTH, segments: int = SEGMENTS,
         loss_tokens: int = LENGTH) -> DataFrame:
    """One row per piece: (id, start, length, ids_crc32, doc_tokens, sequence_id, offset).

    An example is the ids of ``prompt_col`` (optional; these bear no loss), then those of
    the text, then id 2. ``start`` is the piece's first id within its example, ``offset``
    its place in the sequence, ``ids_crc32`` a check sum of its ids as little-endian
    32-bit numbers. Null and empty texts are examples of one id. Repeated rows and rows
    without id are examples of their own. An empty table gives no pieces. Sequence ids are
    unique, not gapless.
    """
    kind = examples.schema[id_col].dataType.simpleString()
    prompt = F.lit(None).cast("string") if prompt_col is None else F.col(prompt_col)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        packer = Packer(length, segments, loss_tokens, TaskContext.get().partitionId() << 40)
        names, id_type = ["node", *(c.split()[0] for c in LAYOUT.split(", "))], None

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            packer.pack(last)
            rows, packer.rows = packer.rows, []
            if rows:
                nodes, *numbers = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes, id_type), *(pa.array(n, pa.int64()) for n in numbers)], names)

        end = _little_endian([END])
        for batch in batches:
            id_type = batch.schema.field("node").type
            # only a few of the batch's texts are Python objects at a time
            for first in range(0, batch.num_rows, TEXTS):
                part = batch.slice(first, TEXTS)
                for node, text, before in zip(*(part.column(c).to_pylist() for c in ("node", "text", "prompt"))):
                    ids, loss = tokenizer.ids(text) + end, None
                    if before is not None:
                        asked = tokenizer.ids(before)
                        loss = np.repeat([0, 1], [len(asked) // 4, len(ids) // 4])
                        ids = asked + ids
                    packer.add(node, ids, loss)
                    if len(packer.pieces) >= OPEN_PIECES:
                        yield from packed(last=False)
        yield from packed(last=True)

    rows = examples.select(F.col(id_col).alias("node"), F.col(text_col).alias("text"), prompt.alias("prompt"))
    return rows.mapInArrow(place, f"node {kind}, {LAYOUT}").withColumnRenamed("node", id_col)
