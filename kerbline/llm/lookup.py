"""Look up corpus-wide aggregates for each document's keys, such as its shingles.

This is a group-by on the key followed by a join back to the documents. One row per key would be many
times larger than the text, so keys are shuffled in packets: documents are partitioned into blocks and
keys into buckets, and each block sends each bucket one row of arrays. Keys are deduplicated within
each block, so even a hot key costs only one entry per block.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from io import BytesIO
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from kerbline.llm.batches import (
    arrow_schema,
    register_pickle_by_value,
    rows_to_arrow_table,
)
from kerbline.llm.columns import encode_utf8

# A task processes one block at a time and needs about 20 times the block size in memory.
BLOCK_BYTES = 4 * 2**20
# Below this block count, use smaller blocks to spread the load evenly across the cluster.
_SMALL_BLOCK_COUNT = 256
# The low bits of a key, enough to distinguish nearly all keys within a block.
_KEY_SUFFIX_MASK = np.uint64(2**24 - 1)

Fields = dict[str, np.ndarray]
KeyFinder = Callable[[np.ndarray], tuple[np.ndarray, Fields]]


class Document(NamedTuple):
    """A row of a block. ``version`` distinguishes different texts with the same id."""

    doc_id: int | None
    version: int
    text: bytes


class BlockCache(NamedTuple):
    """Per-block data cached to avoid recomputation: the emitted ``keys`` in lookup order, and any ``arrays``.

    Deserialization returns substitute keys that give the same lookup results as the originals.
    """

    keys: np.ndarray
    arrays: tuple[np.ndarray, ...]


class LookupSpec(NamedTuple):
    """The map (``tell``) and reduce (``answer``) steps of a lookup, with the field types that each emits."""

    told: Mapping[str, type]
    tell: Callable[
        [list[Document]],
        tuple[np.ndarray, Fields] | tuple[np.ndarray, Fields, BlockCache],
    ]
    """Return a block's distinct 64-bit keys, their ``told`` fields, and optionally a `BlockCache`."""
    answered: Mapping[str, type]
    answer: Callable[[np.ndarray, Fields], tuple[np.ndarray, Fields]]
    """Take each key's start offset and the entries. Return a per-key reply mask and the ``answered`` fields."""


def document_version(text: str = "text"):
    """Return the column expression for `Document.version`."""
    return xxhash64(text)


def run_starts(*sorted_columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, given sorted rows as one array per column."""
    changed = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in sorted_columns]
    )
    return np.flatnonzero(np.concatenate(([True], changed)))[: len(sorted_columns[0])]


def _key_addresses(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Return each key's address: its bucket in the upper 32 bits and its tag in the lower 32.

    Only tags are shuffled. Bucket size does not grow with the corpus, so about one key in ten
    thousand collides with another and shares its result. Callers must verify their matches.
    """
    return ((keys >> 32) * np.uint64(n_buckets) >> 32 << 32) | (
        keys & np.uint64(2**32 - 1)
    )


def _encode_packets(
    sender: int, receivers: np.ndarray, fields: Fields, dtypes: Mapping[str, type]
) -> pa.Table:
    """Pack entries into one row per receiver, with a binary column for each field."""
    order = np.argsort(
        receivers.astype(np.min_scalar_type(receivers.max(initial=0))), kind="stable"
    )
    starts = run_starts(receivers[order])
    bounds = np.append(starts, len(order))
    columns = {
        "receiver": receivers[order[starts]].astype(np.int32),
        "sender": np.full(len(starts), sender, np.int32),
    }
    for name, dtype in dtypes.items():
        values = fields[name].astype(dtype, copy=False)[order]
        offsets = pa.py_buffer((bounds * values.itemsize).astype(np.int32))
        columns[name] = pa.Array.from_buffers(
            pa.binary(), len(starts), [None, offsets, pa.py_buffer(values)]
        )
    return pa.table(columns)


def _decode_packets(
    packets: pa.Table, dtypes: Mapping[str, type]
) -> tuple[np.ndarray, Fields]:
    """Unpack ``packets`` into the sender and fields of each entry."""
    fields = {
        name: np.frombuffer(b"".join(packets[name].to_pylist()), dtype)
        for name, dtype in dtypes.items()
    }
    counts = np.array([len(tags) // 4 for tags in packets["tag"].to_pylist()], np.int64)
    return np.repeat(packets["sender"].to_numpy(), counts), fields


def _serialize_cache(cache: BlockCache, block_keys: np.ndarray) -> bytes:
    """Serialize and compress ``cache``, storing only each key's suffix unless it is ambiguous within ``block_keys``."""
    suffixes = (cache.keys & _KEY_SUFFIX_MASK).astype(np.uint32)
    block_suffixes = np.sort((block_keys & _KEY_SUFFIX_MASK).astype(np.uint32))
    collision_mask = np.isin(
        suffixes,
        block_suffixes[1:][block_suffixes[1:] == block_suffixes[:-1]],
        kind="table",
    )
    key_arrays = (
        suffixes.astype(np.uint16),
        (suffixes >> 16).astype(np.uint8),
        np.packbits(collision_mask),
        cache.keys[collision_mask],
    )
    np.savez(archive := BytesIO(), *key_arrays, *cache.arrays)
    with pa.CompressedOutputStream(sink := pa.BufferOutputStream(), "zstd") as stream:
        stream.write(archive.getvalue())
    return sink.getvalue().to_pybytes()


def _deserialize_cache(
    payload: bytes, reply_addresses: np.ndarray, n_buckets: int
) -> BlockCache:
    """Deserialize a block's cache, using ``reply_addresses`` to expand suffixes into substitute keys."""
    with np.load(
        BytesIO(pa.CompressedInputStream(pa.BufferReader(payload), "zstd").read())
    ) as archive:
        low_bits, high_bits, collision_bitmap, full_keys, *arrays = archive.values()
    min_prefixes = (
        (reply_addresses >> 32 << 32) + np.uint64(n_buckets - 1)
    ) // np.uint64(n_buckets)
    reply_keys = min_prefixes << 32 | reply_addresses.astype(np.uint32)
    suffixes = high_bits.astype(np.uint64) << 16 | low_bits
    reply_keys = reply_keys[np.argsort(reply_keys & _KEY_SUFFIX_MASK)]
    keys = np.append(reply_keys, np.uint64(0))[
        (reply_keys & _KEY_SUFFIX_MASK).searchsorted(suffixes)
    ]
    keys = np.where((keys & _KEY_SUFFIX_MASK) == suffixes, keys, suffixes)
    keys[np.flatnonzero(np.unpackbits(collision_bitmap))] = full_keys
    return BlockCache(keys, tuple(arrays))


def _append_cache_packet(
    packets: pa.Table, block_id: int, caches: list[bytes]
) -> pa.Table:
    """Append a packet holding only the block's cache, if any. It is routed through the bucket with the same id."""
    packets = packets.append_column("notes", pa.nulls(len(packets), pa.binary()))
    empty_packet = dict.fromkeys(packets.column_names, b"") | {
        "receiver": block_id,
        "sender": block_id,
    }
    cache_packets = pa.Table.from_pylist(
        [empty_packet | {"notes": payload} for payload in caches], packets.schema
    )
    return pa.concat_tables([packets, cache_packets]) if caches else packets


def _extract_caches(packets: pa.Table) -> list[bytes]:
    return packets["notes"].drop_null().to_pylist()


def _read_documents(block: pa.Table) -> list[Document]:
    sorted_block = block.sort_by([("doc_id", "ascending"), ("version", "ascending")])
    return list(
        map(Document, *(sorted_block[name].to_pylist() for name in Document._fields))
    )


def _build_key_finder(
    addresses: np.ndarray, fields: Fields, n_buckets: int
) -> KeyFinder:
    order = np.argsort(addresses)
    sorted_addresses = np.append(addresses[order], np.uint64(2**64 - 1))

    def find_keys(keys: np.ndarray) -> tuple[np.ndarray, Fields]:
        query_addresses = _key_addresses(keys, n_buckets)
        positions = sorted_addresses.searchsorted(query_addresses)
        matched_indices = np.flatnonzero(sorted_addresses[positions] == query_addresses)
        return matched_indices, {
            name: values[order[positions[matched_indices]]]
            for name, values in fields.items()
        }

    return find_keys


def run_lookup(
    docs: DataFrame,
    lookup: LookupSpec,
    process_block: Callable[..., list[tuple]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Run ``lookup`` over ``docs`` and apply ``process_block`` to each block to produce rows matching ``schema``.

    ``process_block`` receives the documents sorted by id, a `KeyFinder`, and the block's `BlockCache` if
    it has one. Given any of the block's keys, the finder returns the indices of those that have results,
    along with the results. Block assignment depends only on the input rows, so a retried task sees the
    same blocks. The texts are shuffled once.
    """
    register_pickle_by_value()
    input_df = docs.select(
        col("doc_id").cast("long"),
        document_version().alias("version"),
        encode_utf8("text").alias("text"),
    )
    total_bytes = input_df.agg(F.sum(octet_length("text") + 64)).first()[0] or 1
    n_blocks = max(
        ceil(total_bytes / block_bytes),
        min(ceil(16 * total_bytes / block_bytes), _SMALL_BLOCK_COUNT),
    )
    map_dtypes, reply_dtypes = (
        {"tag": np.uint32, **dtypes} for dtypes in (lookup.told, lookup.answered)
    )
    output_schema = arrow_schema(schema)

    def group_by_block():
        block_id = pmod(xxhash64("doc_id", "version"), lit(n_blocks)).cast("int")
        return input_df.withColumn("block", block_id).groupBy("block")

    def build_packet_schema(dtypes: Mapping[str, type]) -> str:
        return ", ".join(
            [
                "receiver int",
                "sender int",
                *(f"{name} binary" for name in (*dtypes, "notes")),
            ]
        )

    def map_block(block: pa.Table) -> pa.Table:
        keys, fields, *caches = lookup.tell(_read_documents(block))
        block_id = block["block"][0].as_py()
        packets = _encode_packets(
            block_id,
            _key_addresses(keys, n_blocks) >> 32,
            {"tag": keys, **fields},
            map_dtypes,
        )
        return _append_cache_packet(
            packets, block_id, [_serialize_cache(cache, keys) for cache in caches]
        )

    def reduce_bucket(bucket: pa.Table) -> pa.Table:
        senders, fields = _decode_packets(bucket, map_dtypes)
        order = np.argsort(fields["tag"])
        fields = {name: values[order] for name, values in fields.items()}
        starts = run_starts(fields["tag"])
        reply_mask, aggregates = lookup.answer(starts, fields)
        key_indices = np.repeat(
            np.arange(len(starts)), np.diff(starts, append=len(order))
        )
        reply_indices = np.flatnonzero(reply_mask[key_indices])
        replies = {
            "tag": fields["tag"][reply_indices],
            **{
                name: values[key_indices[reply_indices]]
                for name, values in aggregates.items()
            },
        }
        bucket_id = bucket["receiver"][0].as_py()
        return _append_cache_packet(
            _encode_packets(
                bucket_id, senders[order[reply_indices]], replies, reply_dtypes
            ),
            bucket_id,
            _extract_caches(bucket),
        )

    def finalize_block(block: pa.Table, replies: pa.Table) -> pa.Table:
        senders, fields = _decode_packets(replies, reply_dtypes)
        addresses = senders.astype(np.uint64) << 32 | fields.pop("tag")
        caches = [
            _deserialize_cache(payload, addresses, n_blocks)
            for payload in _extract_caches(replies)
        ]
        return rows_to_arrow_table(
            process_block(
                _read_documents(block),
                _build_key_finder(addresses, fields, n_blocks),
                *caches,
            ),
            output_schema,
        )

    packets = group_by_block().applyInArrow(map_block, build_packet_schema(map_dtypes))
    replies = packets.groupBy("receiver").applyInArrow(
        reduce_bucket, build_packet_schema(reply_dtypes)
    )
    return (
        group_by_block()
        .cogroup(replies.groupBy("receiver"))
        .applyInArrow(finalize_block, schema)
    )
