"""Distributed hash counting for workloads with roughly one hash per word in the corpus.

One Spark row per hash would shuffle several times the corpus size. Instead, documents are
partitioned into *blocks* of a few megabytes, and the hash space into the same number of *buckets*:

1. Each block packs its distinct hashes and local counts into one request row per bucket range
   (:meth:`Census.questions`). A block sends each hash only once, even for hot keys.
2. Each bucket sums the counts and returns them in request order (:meth:`Census.answer`).
3. Each block is cogrouped with its responses, recomputes its hashes and looks up their counts
   (:func:`counts`).

If every block wrote to every bucket, the row count would grow quadratically with the corpus. The
sum therefore uses tree aggregation: a *relay* merges the requests from several blocks for one
bucket range and forwards them to narrower ranges. No group sends or receives more than ``fan_out``
rows. With the defaults, one hop handles up to 34 GB and two hops handle up to 280 TB.

Blocks, relays and buckets grow in number with the corpus, not in size. Partitioning is
deterministic and depends only on content, so a retried task emits exactly the same rows.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgraph.llm.support import buffers, cluster, documents
from snapgraph.llm.support.words import DIGEST_DTYPE

MESSAGE_SCHEMA = (
    "sender bigint, receiver bigint, buckets binary, keys binary, counts binary"
)

# At this fan-out, a 4 MB block still packs about 100 hashes into each row.
FAN_OUT = 8192

# Counts are serialized as uint16 and saturate at this value.
MAX_COUNT = np.iinfo(np.uint16).max


@dataclass(frozen=True)
class Census:
    """Partitioning of a corpus into ``fan_out ** hops`` blocks and the same number of buckets."""

    fan_out: int
    hops: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int, fan_out: int = FAN_OUT) -> "Census":
        """Size the layout so that blocks of ``docs`` average at most ``block_bytes`` of text."""
        cluster.ship_library(docs.sparkSession)
        row_bytes = F.octet_length(documents.text()) + 32
        total_bytes = docs.agg(F.sum(row_bytes)).first()[0] or 0
        min_blocks = max(
            -(-total_bytes // block_bytes),
            cluster.get_shuffle_partitions(docs.sparkSession),
        )
        return cls.with_blocks(min_blocks, fan_out)

    @classmethod
    def with_blocks(cls, min_blocks: int, fan_out: int = FAN_OUT) -> "Census":
        """Create a layout with at least ``min_blocks`` blocks in the fewest hops ``fan_out`` allows."""
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2")
        hops = next(hops for hops in count(1) if fan_out**hops >= min_blocks)
        root = math.floor(min_blocks ** (1 / hops))
        return cls(
            next(width for width in count(root) if width**hops >= min_blocks), hops
        )

    @property
    def size(self) -> int:
        """The number of blocks, which equals the number of buckets and of relays per hop."""
        return self.fan_out**self.hops

    def each_block(
        self,
        docs: DataFrame,
        responses: DataFrame | None,
        func: Callable[[int, pa.Table, pa.Table | None], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``func`` with each block's ID, documents and responses.

        The documents have ``row`` and ``text`` columns and a deterministic order. Across repeated
        calls within one query, Spark shuffles the texts once and reuses that exchange.
        """
        block = F.pmod(F.xxhash64("row"), F.lit(self.size)).alias("block")
        blocks = docs.select(documents.row_key(), documents.text()).select("*", block)

        def process_block(
            key: tuple, rows: pa.Table, block_responses: pa.Table | None
        ) -> pa.Table:
            return func(
                key[0].as_py(), documents.sort_by_row_key(rows), block_responses
            )

        if responses is None:
            return blocks.groupBy("block").applyInArrow(
                lambda key, rows: process_block(key, rows, None), schema
            )
        return (
            blocks.groupBy("block")
            .cogroup(responses.groupBy("sender"))
            .applyInArrow(process_block, schema)
        )

    def questions(self, block: int, hashes: np.ndarray) -> pa.Table:
        """Build count requests for ``hashes``, which may be 64-bit hashes or digests.

        The high 32 bits of a hash select the bucket, and only the low 32 bits are sent. Collisions
        therefore inflate a few counts in 10,000, but never cause undercounting. Digests are sent in
        full, so their counts are exact.
        """
        unique_hashes, local_counts = np.unique(hashes, return_counts=True)
        shift = np.uint64(32)
        if hashes.dtype == DIGEST_DTYPE:
            keys = unique_hashes
            prefixes = unique_hashes.view(">u8")[::2]
        else:
            keys = unique_hashes.astype(np.uint32)
            prefixes = unique_hashes
        buckets = ((prefixes >> shift) * np.uint64(self.size) >> shift).astype(
            np.uint32
        )
        return _pack_messages(
            block, self.size // self.fan_out, buckets, keys, local_counts
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return one response per request, with the counts of its keys summed over all blocks."""
        return self._answer(requests, self.size // self.fan_out)

    def _answer(self, requests: DataFrame, range_size: int) -> DataFrame:
        """Recursively resolve requests whose receivers each cover ``range_size`` buckets."""
        if range_size == 1:
            return requests.groupBy("receiver").applyInArrow(
                _aggregate_counts, MESSAGE_SCHEMA
            )
        next_range_size = range_size // self.fan_out
        relays = requests.groupBy("receiver")
        forwarded = relays.applyInArrow(
            lambda group: _relay_requests(group, next_range_size), MESSAGE_SCHEMA
        )
        responses = self._answer(forwarded, next_range_size)
        # Responses derive from the requests, so use fresh column references to avoid ambiguity.
        grouped_requests = requests.toDF(*requests.columns).groupBy("receiver")
        return grouped_requests.cogroup(responses.groupBy("sender")).applyInArrow(
            _relay_responses, MESSAGE_SCHEMA
        )


def counts(hashes: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Return the corpus-wide count of each hash. ``hashes`` must match the requested hashes."""
    return _totals(responses)[np.unique(hashes, return_inverse=True)[1]]


def make_passthrough_message(block: int, payload: bytes) -> pa.Table:
    """Build a message returned unchanged with the responses; see :func:`read_passthrough_payload`."""
    return _build_message_table([block], [-1 - block], keys=[payload])


def read_passthrough_payload(responses: pa.Table) -> bytes:
    """Return the passthrough payload that a block sent with its requests."""
    return responses.filter(pc.field("receiver") < 0)["keys"][0].as_py()


def _pack_messages(
    sender: int,
    range_size: int,
    buckets: np.ndarray,
    keys: np.ndarray,
    local_counts: np.ndarray,
) -> pa.Table:
    """Pack keys, already sorted by bucket, into one message per range of ``range_size`` buckets.

    Each range has ``range_size`` receivers, and senders are distributed across them.
    """
    receivers = (
        buckets.astype(np.int64) // range_size * range_size + sender % range_size
    )
    starts = np.flatnonzero(np.diff(receivers, prepend=-1))
    offsets = np.append(starts, len(keys))
    columns = {"keys": keys, "counts": _clip_counts(local_counts)}
    if range_size > 1:
        columns["buckets"] = buckets
    packed = {
        name: buffers.to_binary(values, offsets) for name, values in columns.items()
    }
    return _build_message_table(
        np.full(len(starts), sender), receivers[starts], **packed
    )


def _aggregate_counts(requests: pa.Table) -> pa.Table:
    """Sum the counts by key within one bucket and return the responses."""
    keys, local_counts = _unpack_requests(requests)
    _, inverse = np.unique(keys, return_inverse=True)
    return _build_responses(
        requests, _clip_counts(np.bincount(inverse, local_counts))[inverse]
    )


def _relay_requests(requests: pa.Table, range_size: int) -> pa.Table:
    """Build a relay's outgoing requests by deduplicating keys and summing their counts."""
    keys, local_counts = _unpack_requests(requests)
    buckets, keys, inverse = _deduplicate_keys(requests, keys)
    return _pack_messages(
        requests["receiver"][0].as_py(),
        range_size,
        buckets,
        keys,
        np.bincount(inverse, local_counts),
    )


def _relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
    """Map the responses that a relay received back to its incoming requests."""
    keys, _ = _unpack_requests(requests)
    *_, inverse = _deduplicate_keys(requests, keys)
    return _build_responses(requests, _totals(responses)[inverse])


def _deduplicate_keys(
    requests: pa.Table, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate (bucket, key) pairs, returning sorted buckets, keys and the inverse indices."""
    buckets, _ = buffers.from_binary(requests["buckets"], np.uint32)
    order = np.lexsort((keys, buckets))
    buckets, keys = buckets[order], keys[order]
    is_new = np.ones(len(keys), bool)
    is_new[1:] = (keys[1:] != keys[:-1]) | (buckets[1:] != buckets[:-1])
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_new) - 1
    return buckets[is_new], keys[is_new], inverse


def _unpack_requests(requests: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the requests' keys and local counts. Both are empty for a passthrough message."""
    local_counts, _ = buffers.from_binary(requests["counts"], np.uint16)
    if not len(local_counts):
        return np.empty(0, np.uint32), local_counts
    keys, _ = buffers.from_binary(requests["keys"])
    return (
        keys.view(
            DIGEST_DTYPE
            if len(keys) == len(local_counts) * DIGEST_DTYPE.itemsize
            else np.uint32
        ),
        local_counts,
    )


def _build_responses(requests: pa.Table, totals: np.ndarray) -> pa.Table:
    """Replace each request's keys and counts with ``totals``. Passthrough messages are unchanged."""
    if not len(totals):
        return requests
    _, offsets = buffers.from_binary(requests["counts"], np.uint16)
    return _build_message_table(
        requests["sender"],
        requests["receiver"],
        counts=buffers.to_binary(totals, offsets),
    )


def _totals(responses: pa.Table) -> np.ndarray:
    """Return the counts from one sender's responses, in request order."""
    return buffers.from_binary(responses.sort_by("receiver")["counts"], np.uint16)[0]


def _clip_counts(values: np.ndarray) -> np.ndarray:
    return np.minimum(values, MAX_COUNT).astype(np.uint16)


def _build_message_table(senders, receivers, **columns) -> pa.Table:
    """Build a message table, filling any omitted binary columns with empty bytes."""
    defaults = dict.fromkeys(
        ("buckets", "keys", "counts"), pa.repeat(b"", len(senders))
    )
    return pa.table({"sender": senders, "receiver": receivers} | defaults | columns)
