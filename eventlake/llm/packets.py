"""Shuffle narrow integer rows as compressed packets, one per task block and lane.

A lane is a logical partition. A Spark row costs 8 bytes per field plus 12 bytes of overhead, so
shuffling one row per word would move several times the corpus size. Tables in this module are
matrices of 64-bit integers with shape (columns, rows).

Each block is split into at most ``FAN_OUT`` packets to keep packets large. If there are more lanes
than that, packets are first shuffled by lane range and then split again within each range.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACKET_SCHEMA = "lane bigint, packet binary"
FAN_OUT = 1024

# Values are stored in two bytes. This sentinel marks a value in the trailing 64-bit section.
_ESCAPE = 0xFFFF
_CHUNK_ROWS = 1 << 20


def pack(
    lanes: np.ndarray, columns: Sequence[np.ndarray], lane_count: int
) -> pa.RecordBatch:
    """Build packets for ``shuffle_packets``, each sorted and delta-encoded on its first column."""
    if (lanes_per_packet := _partitions_per_packet(lane_count)) > 1:
        lanes, columns = lanes - lanes % lanes_per_packet, [
            *columns,
            lanes % lanes_per_packet,
        ]
    order = np.argsort(columns[0])
    downcast_lanes = lanes.astype(np.min_scalar_type(lanes.max(initial=0)))
    order = order[np.argsort(downcast_lanes[order], stable=True)]
    lanes = lanes[order]
    table = np.stack([column[order].view(np.int64) for column in columns])
    starts = np.flatnonzero(np.diff(lanes, prepend=-1))
    compressor = zstandard.ZstdCompressor(level=1)
    packets = []
    for start, end in pairwise([*starts.tolist(), len(lanes)]):
        table[0, start + 1 : end] = np.diff(table[0, start:end])
        values = table[:, start:end].ravel().view(np.uint64)
        values_u16 = np.minimum(values, _ESCAPE).astype("<u2")
        sections = (
            np.array([len(table), end - start], "<u4"),
            values_u16,
            values[values_u16 == _ESCAPE],
        )
        packets.append(compressor.compress(b"".join(map(_to_byte_planes, sections))))
    return pa.record_batch(
        [lanes[starts], pa.array(packets, pa.binary())], ["lane", "packet"]
    )


def shuffle_packets(
    packets: DataFrame, lane_count: int, whole_lanes: bool = False
) -> DataFrame:
    """Repartition and sort packets by lane. Skewed lanes are split across tasks.

    With ``whole_lanes``, every lane is assigned to exactly one task, even if it has no rows.
    """
    lanes_per_packet = lane_count
    while (lanes_per_packet := _partitions_per_packet(lanes_per_packet)) > 1:
        rebalanced = packets.hint("rebalance", "lane").sortWithinPartitions("lane")
        packets = rebalanced.mapInArrow(
            partial(_repack_packets, lane_count=lanes_per_packet), PACKET_SCHEMA
        )
    if not whole_lanes:
        return packets.hint("rebalance", "lane").sortWithinPartitions("lane")
    placeholders = packets.sparkSession.range(lane_count).select(
        "id", F.lit(None).cast("binary")
    )
    return packets.union(placeholders).repartition("lane").sortWithinPartitions("lane")


def unpack(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
    """Yield each lane and its decoded rows in bounded-size chunks. Input must be sorted by lane."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["lane"].to_pylist(), batch["packet"])
    )
    for lane, lane_rows in groupby(rows, itemgetter(0)):
        yield lane, _chunks(
            packet.as_buffer() for _, packet in lane_rows if packet.is_valid
        )


def sum_by_key(
    keys: Sequence[np.ndarray], values: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Group by ``keys`` and return the key columns followed by the summed value columns."""
    names = [str(i) for i in range(len(keys) + len(values))]
    groups = pa.table([*keys, *values], names).group_by(
        names[: len(keys)], use_threads=False
    )
    summed = groups.aggregate([(name, "sum") for name in names[len(keys) :]])
    return [column.to_numpy() for column in summed.columns]


def _partitions_per_packet(lane_count: int) -> int:
    lanes_per_packet = 1
    while lanes_per_packet * FAN_OUT < lane_count:
        lanes_per_packet *= FAN_OUT
    return lanes_per_packet


def _repack_packets(
    batches: Iterator[pa.RecordBatch], lane_count: int
) -> Iterator[pa.RecordBatch]:
    for first_lane, chunks in unpack(batches):
        for chunk in chunks:
            yield pack(first_lane + chunk[-1], chunk[:-1], lane_count)


def _chunks(packets: Iterable[pa.Buffer]) -> Iterator[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    buffer = []
    buffered_rows = 0
    for packet in packets:
        raw = np.frombuffer(decompressor.decompress(packet), np.uint8)
        column_count, row_count = _from_byte_planes(raw[:8], "<u4").tolist()
        values = _from_byte_planes(
            raw[8 : 8 + 2 * column_count * row_count], "<u2"
        ).astype(np.int64)
        values[values == _ESCAPE] = _from_byte_planes(
            raw[8 + 2 * column_count * row_count :], "<i8"
        )
        np.cumsum(values[:row_count], out=values[:row_count])
        buffer.append(values.reshape(column_count, row_count))
        if (buffered_rows := buffered_rows + row_count) >= _CHUNK_ROWS:
            chunk = np.hstack(buffer)
            buffer = []
            buffered_rows = 0
            yield chunk
    if buffer:
        yield np.hstack(buffer)


def _to_byte_planes(values: np.ndarray) -> bytes:
    """Byte-shuffle values (all first bytes, then all second bytes, etc.) for better compression."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_byte_planes(planes: np.ndarray, dtype: str) -> np.ndarray:
    return (
        np.stack(np.split(planes, np.dtype(dtype).itemsize), axis=1).view(dtype).ravel()
    )
