"""Pack documents into training sequences using bounded-space online best-fit bin packing.

``split_into_pieces`` tokenizes without a shuffle. ``pack_pieces`` hash-partitions the pieces into
independent streams to balance the load regardless of document source or length, then packs each
stream with a fixed number of open sequences.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
)
from pyspark.sql.types import LongType, StructField, StructType

from shelfspark.llm.arrays import (
    Texts,
    lengths_to_offsets,
    expand_ranges,
    iter_row_slices,
)
from shelfspark.llm.frames import unused_column_name, text_or_empty
from shelfspark.llm.tokenizing import ENCODE_BATCH_BYTES, Encoder, broadcast_vocabulary

_PIECE_SCHEMA = (
    "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, token_ids BINARY"
)


class BestFitPacker:
    """Best-fit packer with at most ``limit`` open bins. The fullest is closed to open another.

    Bit ``n`` of a bitmask is set when some bin has exactly ``n`` free slots. The best fit is the
    lowest set bit at or above the item size, and the fullest bin is the lowest set bit overall.
    """

    def __init__(self, capacity: int, limit: int) -> None:
        self._capacity, self._limit = capacity, limit
        self._bins: list[list[int]] = [[] for _ in range(capacity)]
        self._spaces = self._open = self._made = 0

    def place(self, size: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset within it."""
        if not 0 < size <= self._capacity:
            raise ValueError(f"a piece of {size} tokens does not fit {self._capacity}")
        if fit_mask := self._spaces >> size << size:
            bin_id, free = self._take_fullest(fit_mask)
        else:
            if self._open == self._limit and size < self._capacity:
                self._take_fullest(self._spaces)
            bin_id, free = self._made, self._capacity
            self._made += 1
        if remaining := free - size:
            self._bins[remaining].append(bin_id)
            self._spaces |= 1 << remaining
            self._open += 1
        return bin_id, self._capacity - free

    def _take_fullest(self, free_mask: int) -> tuple[int, int]:
        free = (free_mask & -free_mask).bit_length() - 1
        bin_id = self._bins[free].pop()
        if not self._bins[free]:
            self._spaces ^= 1 << free
        self._open -= 1
        return bin_id, free


def split_into_pieces(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of up to ``capacity`` tokens.

    Each document yields as few pieces as possible, and only its first piece may be short. The
    output columns are ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length`` and ``token_ids`` (little-endian uint32). Null or empty text yields only ``end_id``.
    Rows with null or duplicate ids are still processed. Other input columns are dropped.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value)
        for batch in batches:
            for rows in iter_row_slices(batch["text"], ENCODE_BATCH_BYTES):
                tokens = encoder.encode(Texts.of(batch["text"][rows]))
                ids = np.insert(tokens.ids, tokens.offsets[1:], end_id).astype("<u4")
                doc_lengths = np.diff(tokens.offsets) + 1
                piece_counts = -(-doc_lengths // capacity)
                doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
                piece_idx = expand_ranges(np.zeros_like(piece_counts), piece_counts)
                ends = (
                    doc_lengths[doc_idx]
                    - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
                )
                starts = np.maximum(ends - capacity, 0)
                id_bytes = Texts(
                    ids.view(np.uint8), 4 * lengths_to_offsets(ends - starts)
                ).to_arrow()
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_idx),
                        "piece": np.int32(piece_idx),
                        "start": starts,
                        "length": ends - starts,
                        "token_ids": id_bytes.cast(pa.binary()),
                    }
                )

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(tokenize_and_split, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    n_documents: int,
    capacity: int = 2048,
    open_bins: int = 64,
    stream_documents: int = 16384,
    lookahead: int = 256,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``; other columns are passed through.
    ``n_documents`` only determines the number of streams, each of about ``stream_documents``
    documents. Streams are sorted by document so that task retries are deterministic. Each stream
    keeps up to ``open_bins`` sequences open and buffers the next ``lookahead`` pieces, placing
    them longest first. With ``lookahead=1``, pieces are placed in arrival order.
    """
    if min(open_bins, lookahead) < 1:
        raise ValueError("open_bins and lookahead must be at least 1")
    pieces = pieces.drop("sequence_id", "offset")
    n_streams = max(1, ceil(n_documents / stream_documents))
    stream_col = unused_column_name(pieces)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packers = defaultdict(lambda: BestFitPacker(capacity, open_bins))
        for batch in _rebatch(lookahead, batches):
            stream_ids = batch[stream_col].to_numpy()
            lengths = batch["length"].to_numpy()
            positions = np.zeros((2, len(batch)), np.int64)
            for row in np.argsort(-lengths, kind="stable"):
                positions[:, row] = packers[stream_ids[row]].place(int(lengths[row]))
            packed = batch.drop_columns(stream_col)
            packed = packed.append_column(
                "sequence_id", pa.array(positions[0] * n_streams + stream_ids)
            )
            yield packed.append_column("offset", pa.array(positions[1]))

    position_fields = [
        StructField("sequence_id", LongType()),
        StructField("offset", LongType()),
    ]
    return (
        pieces.withColumn(
            stream_col, pmod(F.hash("doc_id", "piece", "length"), lit(n_streams))
        )
        .repartitionById(n_streams, stream_col)
        .sortWithinPartitions(stream_col, "doc_id", "piece", "length")
        .mapInArrow(pack_partition, StructType([*pieces.schema, *position_fields]))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids``, document ids and piece lengths."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "token_ids")))
    tokens = aggregate("pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            tokens.alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _rebatch(
    batch_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        while len(batch) >= (rows_needed := batch_size - sum(map(len, buffer))):
            yield pa.concat_batches([*buffer, batch[:rows_needed]])
            buffer, batch = [], batch[rows_needed:]
        if len(batch):
            buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)
