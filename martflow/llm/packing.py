"""Packs texts into training sequences under several limits at once.

A sequence may hold so many tokens, so many segments and so many tokens that bear loss.
Each open sequence takes the waiting piece whose needs, as shares of the limits, have the
largest dot product with the room that is left (vector bin packing). When no whole piece
fits, the largest one is cut to fill the sequence, so hardly anything is padded.

Each task packs the texts of its own partition and holds a bounded number of waiting
pieces. The last tokens of a partition make sequences whose lengths are powers of two,
which trainers run without padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.corpus import documents, map_columns, tokenizer_file
from martflow.llm.tokenizing import share_ranks, text_ids

RANKS = "byte_bpe_50k.tiktoken"
#: The token that ends each text.
END = 1
#: Pieces that wait in a task; half of them are packed whenever so many wait.
WAITING = 2048
SCHEMA = (
    "doc_id long, start long, length long, loss_tokens long, doc_tokens long, sequence_id long, offset long, ids binary"
)


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


class Packer:
    """The waiting pieces of one task. A piece bears loss from ``loss_from`` to its end."""

    def __init__(self, limits: Limits, first_sequence: int):
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.needs = np.zeros((2 * WAITING, 3))
        self.pieces: list[tuple] = []
        self.sequence = first_sequence
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes, loss_from: int) -> None:
        self._wait(doc_id, ids, 0, loss_from, len(ids) // 4)
        if len(self.pieces) >= WAITING:
            self.pack(WAITING // 2)

    def pack(self, leave: int = 0) -> None:
        """Fill sequences until at most ``leave`` pieces wait."""
        while len(self.pieces) > leave:
            waiting = int(self.needs[: len(self.pieces), 0].sum())
            self._fill(min(int(self.limits[0]), 1 << waiting.bit_length() - 1))

    def _wait(self, doc_id, ids: bytes, start: int, loss_from: int, end: int) -> None:
        self.needs[len(self.pieces)] = end - start, 1, end - max(start, loss_from)
        self.pieces.append((doc_id, ids, start, loss_from, end))

    def _take(self, i: int) -> tuple:
        piece, last = self.pieces[i], self.pieces.pop()
        if i < len(self.pieces):
            self.pieces[i] = last
            self.needs[i] = self.needs[len(self.pieces)]
        return piece

    def _fill(self, tokens: int) -> None:
        room, offset = np.array([tokens, *self.limits[1:]]), 0
        while room[0] and room[1] and self.pieces:
            needs = self.needs[: len(self.pieces)]
            match = np.where((needs <= room).all(axis=1), needs @ (room / self.limits**2), -1.0)
            best = int(match.argmax())
            cut = match[best] < 0
            if cut:
                best = int(needs[:, 0].argmax())
            doc_id, ids, start, loss_from, end = self._take(best)
            if cut:
                stop = int(min(start + room[0], max(start, loss_from) + room[2], end))
                if stop < end:
                    self._wait(doc_id, ids, stop, loss_from, end)
                if stop == start:
                    break
                end = stop
            loss = end - min(end, max(start, loss_from))
            self.rows.append((doc_id, start, end - start, loss, len(ids) // 4, self.sequence, offset, ids[4 * start : 4 * end]))
            offset += end - start
            room -= end - start, 1, loss
        self.sequence += 1


def pack_texts(texts: DataFrame, ranks_path: str, limits: Limits = Limits()) -> DataFrame:
    """One row per piece of a text: where it lies in its document and in its sequence.

    ``texts`` has ``doc_id``, ``text`` and, for instruction data, ``prompt``, whose tokens
    come first and bear no loss. Missing texts count as empty and still give their end
    token; repeated rows are packed each on its own; other columns are ignored. ``ids``
    holds the piece's ids, four bytes each, little-endian.
    """
    ranks = share_ranks(texts.sparkSession, ranks_path)
    prompt = F.col("prompt") if "prompt" in texts.columns else F.lit("")
    columns = [F.coalesce(c, F.lit("")).alias(name) for c, name in ((prompt, "prompt"), (F.col("text"), "text"))]
    names = [c.split()[0] for c in SCHEMA.split(", ")]

    def task(batches: Iterator[dict]) -> Iterator[dict]:
        ids_of, end = text_ids(ranks), END.to_bytes(4, "little")
        packer = Packer(limits, TaskContext.get().partitionId() << 40)

        def packed() -> dict:
            rows, packer.rows = packer.rows, []
            return dict(zip(names, zip(*rows, strict=True), strict=True)) if rows else dict.fromkeys(names, ())

        for batch in batches:
            for doc_id, before, text in zip(batch["doc_id"], batch["prompt"], batch["text"], strict=True):
                context = ids_of.of(before) if before else b""
                packer.add(doc_id, context + ids_of.of(text) + end, len(context) // 4)
                if len(packer.rows) >= WAITING:
                    yield packed()
        packer.pack()
        yield packed()

    return map_columns(texts.select(F.col("doc_id").cast("long").alias("doc_id"), *columns), SCHEMA, task)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack_texts(documents(spark, data_dir).select("doc_id", "text"), tokenizer_file(RANKS))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def pack_kept(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The sequences of ``docs`` with their token ids, ready for training."""
    return pack_texts(docs.select("doc_id", "text"), tokenizer_file(RANKS))
