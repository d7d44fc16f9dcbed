"""Near-duplicate detection using 64-bit SimHash fingerprints (Charikar 2002) and a byte-level inverted index.

Fingerprints within Hamming distance ``d`` agree in at least ``8 - d`` of their eight bytes. An inverted index from
(position, byte) to fingerprints counts the bytes that each pair shares; pairs that reach this minimum are verified.

The index is sharded to keep the cost well below quadratic. A route is a set of byte positions used as a blocking key,
and a shard holds the fingerprints that agree at those positions. Any ``8 - d`` positions contain a complete route, so
comparing only within shards loses no matches. Routes get longer as the corpus grows, which keeps the shards small.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from airledger.llm.documents import document_key, to_keyed_rows, sanitised_text
from airledger.llm.tasks import split_ranges_by_size, expand_ranges, make_text_udf
from airledger.operators.bounded import broadcast_if_few_rows
from airledger.operators.components import connected_components, find_roots
from airledger.sources.workspace import stage_as_parquet

HASH_SEED = 42

_ENTRIES_PER_TASK = 200_000
_HASHES_PER_BATCH = 16_384
_MEAN_SHARD_ENTRIES = 4096
_TALLIES_PER_BATCH = 1_000_000


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    slice_size: int = 2048,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` per row, labelling each connected component by its smallest id.

    Texts with no words, including nulls, get fingerprint 0 and are matched like any other. ``component_id`` is null
    only if every id in the group is null. ``slice_size`` only affects how the work is distributed; see
    ``link_similar_fingerprints``.
    """
    doc_fingerprints, groups = _cluster_by_fingerprint(
        docs, shingle_words, max_distance, slice_size
    )
    component_id = F.col("leader.doc_id").alias("component_id")
    # Reading both sides from staged files lets Spark split the skewed partition of a heavily duplicated fingerprint.
    return doc_fingerprints.join(stage_as_parquet(groups), "fingerprint").select(
        "key.doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    slice_size: int = 2048,
) -> DataFrame:
    """Deduplicate documents, keeping exactly one row with the smallest id per ``near_duplicate_groups`` group."""
    doc_fingerprints, groups = _cluster_by_fingerprint(
        docs, shingle_words, max_distance, slice_size
    )
    canonical_keys = groups.where("leads").select(F.col("leader").alias("key"), "leads")
    key_counts = (
        doc_fingerprints.groupBy("key").count().join(canonical_keys, "key", "left")
    )
    # Only keys being dropped and canonical keys that occur more than once need to be looked up.
    affected_keys = broadcast_if_few_rows(
        key_counts.where(F.isnull("leads") | (F.col("count") > 1))
    )
    deduplicated = (
        to_keyed_rows(docs)
        .join(broadcast_if_few_rows(affected_keys.where("leads")), "key", "left_semi")
        .dropDuplicates(["key"])
    )
    return (
        to_keyed_rows(docs)
        .join(affected_keys, "key", "left_anti")
        .union(deduplicated)
        .select("row.*")
    )


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash of non-null text as a long. A bit is set if it is set in over half of the shingle hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with too few words forms a single shingle.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _simhash(data, shingle_words)
                for data in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return make_text_udf(hash_batch, "long")(text)


def link_similar_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    slice_size: int = 2048,
    route_bytes: int | None = None,
) -> DataFrame:
    """Return edges ``(a, b)`` that form the same connected components as all pairs within ``max_distance`` bits.

    The fingerprints must be distinct and are read several times. Each task emits a spanning forest instead of all
    its matching pairs. A skewed shard with more than ``slice_size`` entries and over four times the mean, as caused
    by a large near-duplicate group, is split into slices, and each pair of slices is compared in its own cell.
    Neither slicing nor ``route_bytes``, which defaults to the ``route_length`` for the fingerprint count, affects
    the resulting components.
    """
    if not 0 <= max_distance <= 5:
        raise ValueError("max_distance must be 0 to 5 bits")
    n_fingerprints = fingerprints.count()
    route_bytes = route_bytes or route_length(n_fingerprints, max_distance)
    routes = covering_routes(route_bytes, 8 - max_distance)
    slice_size = max(slice_size, 4 * n_fingerprints // 256**route_bytes)

    def build_shard_key(route_index: int, route: tuple[int, ...]) -> Column:
        byte_values = (
            F.shiftright("fingerprint", 8 * position).bitwiseAND(255)
            for position in route
        )
        return reduce(
            lambda acc, byte: acc * 256 + byte,
            byte_values,
            F.lit(route_index).cast("long"),
        )

    entries = fingerprints.select(
        "fingerprint",
        F.explode(F.array(*starmap(build_shard_key, enumerate(routes)))).alias("shard"),
    )
    skewed_shards = (
        entries.groupBy("shard")
        .agg(F.ceil(F.count("*") / slice_size).alias("n_slices"))
        .where("n_slices > 1")
    )
    with_slice_counts = entries.join(
        broadcast_if_few_rows(skewed_shards), "shard", "left"
    ).fillna({"n_slices": 1})
    own_slice = F.pmod(F.xxhash64("fingerprint"), F.col("n_slices"))
    other_slice = F.col("other")
    cells = with_slice_counts.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("n_slices") - 1))
    ).select(
        "fingerprint",
        "shard",
        (
            F.least(own_slice, other_slice) * F.col("n_slices")
            + F.greatest(own_slice, other_slice)
        ).alias("cell"),
        F.signum(own_slice - other_slice).cast("byte").alias("side"),
    )

    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(cells.count() // _ENTRIES_PER_TASK, 16 * parallelism)
    buckets = cells.groupBy(
        F.pmod(F.xxhash64("shard", "cell"), F.lit(n_buckets)).alias("bucket")
    )
    return buckets.applyInArrow(
        lambda bucket: _spanning_links(bucket, routes, max_distance), "a long, b long"
    )


def route_length(n_fingerprints: int, max_distance: int) -> int:
    """Return the shortest route length, at least two bytes, that keeps shards small.

    The length is capped so that one of the required shared bytes is left for the inverted index to match. Each extra
    byte requires more routes, but reduces a fingerprint's candidates per route by a factor of 256.
    """
    max_length = 7 - max_distance
    return next(
        (
            n
            for n in range(2, max_length)
            if n_fingerprints <= _MEAN_SHARD_ENTRIES * 256**n
        ),
        max_length,
    )


def covering_routes(length: int, min_shared: int) -> list[tuple[int, ...]]:
    """Greedily select routes of ``length`` positions so that any ``min_shared`` of the eight positions contain one."""
    if not 2 <= length < min_shared:
        raise ValueError(f"a route must have 2 to {min_shared - 1} bytes")
    # By the pigeonhole principle, at least one group contains enough shared positions for a route.
    n_groups = (min_shared - 1) // (length - 1)
    candidates = [
        route
        for group in range(n_groups)
        for route in combinations(range(group, 8, n_groups), length)
    ]
    routes, uncovered = [], list(map(set, combinations(range(8), min_shared)))
    while uncovered:
        routes.append(
            max(
                candidates,
                key=lambda route: sum(shared.issuperset(route) for shared in uncovered),
            )
        )
        uncovered = [
            shared for shared in uncovered if not shared.issuperset(routes[-1])
        ]
    return routes


def _cluster_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int, slice_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's key and fingerprint, and each fingerprint's group.

    ``leader`` is the key of the group's canonical document; ``leads`` is true for that document's fingerprint.
    """
    doc_fingerprints = stage_as_parquet(
        docs.select(
            document_key(),
            fingerprint(sanitised_text(), shingle_words).alias("fingerprint"),
        )
    )
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("nameless"), "key")
    nodes = stage_as_parquet(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = link_similar_fingerprints(
        nodes.select("fingerprint"), max_distance, slice_size
    )
    components = connected_components(edges).select(
        F.col("node").alias("fingerprint"), "component"
    )
    linked_nodes = stage_as_parquet(nodes.join(components, "fingerprint"))
    with_canonical = linked_nodes.join(
        broadcast_if_few_rows(
            linked_nodes.groupBy("component").agg(F.min("first").alias("eldest"))
        ),
        "component",
    )
    canonical = F.coalesce("eldest", "first")
    groups = nodes.join(
        with_canonical.select("fingerprint", "eldest"), "fingerprint", "left"
    )
    return doc_fingerprints, groups.select(
        "fingerprint",
        canonical["key"].alias("leader"),
        (canonical == F.col("first")).alias("leads"),
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    batches = (
        hashes[start : start + _HASHES_PER_BATCH]
        for start in range(0, len(hashes) + 1, _HASHES_PER_BATCH)
    )
    bit_counts = sum(
        np.unpackbits(batch.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
        for batch in batches
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def _spanning_links(
    entries: pa.Table, routes: list[tuple[int, ...]], max_distance: int
) -> pa.Table:
    entries = entries.sort_by(
        [(name, "ascending") for name in ("shard", "cell", "side")]
    )
    fingerprints = entries["fingerprint"].to_numpy()
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    for left, right, n_shared in _count_shared_bytes(entries, routes):
        is_candidate = n_shared >= 8 - max_distance
        left = left[is_candidate]
        right = right[is_candidate]
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        roots = find_roots(
            len(nodes),
            roots[node_ids[left[is_match]]],
            roots[node_ids[right[is_match]]],
        )[roots]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table({"a": nodes[roots[non_roots]], "b": nodes[non_roots]})


def _count_shared_bytes(
    entries: pa.Table, routes: list[tuple[int, ...]]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield bounded batches of entry pairs that share a posting list, with their shared byte counts.

    Entries must be sorted. Each cell has its own posting lists. In a single-slice cell (side 0), an entry is paired
    with the later entries in its list; in a two-slice cell, side -1 is paired with side 1. Bytes in the shard key
    need no posting list.
    """
    n, route_bytes = len(entries), len(routes[0])
    n_lists = 8 - route_bytes
    shard, cell, side = (entries[name].to_numpy() for name in ("shard", "cell", "side"))
    cell_ids = np.cumsum(
        (np.diff(shard, prepend=-1) != 0) | (np.diff(cell, prepend=-1) != 0)
    )
    other_positions = np.array(
        [[p for p in range(8) if p not in route] for route in routes]
    )[shard >> 8 * route_bytes]
    byte_values = np.take_along_axis(
        entries["fingerprint"].to_numpy().view(np.uint8).reshape(n, 8),
        other_positions,
        1,
    )

    list_keys = 2 * (
        (cell_ids[:, None] * n_lists + np.arange(n_lists)) * 256 + byte_values
    )
    keys = (list_keys + (side > 0)[:, None]).ravel()
    order = np.argsort(keys, kind="stable")
    keys, postings = keys[order], order // n_lists
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    candidate_starts = np.where(
        (side == 0)[:, None],
        ranks.reshape(n, n_lists) + 1,
        np.searchsorted(keys, list_keys + 1),
    )
    n_candidates = (np.searchsorted(keys, list_keys + 2) - candidate_starts) * (
        side <= 0
    )[:, None]

    for start, end in split_ranges_by_size(
        n_candidates.sum(axis=1), _TALLIES_PER_BATCH
    ):
        left = np.repeat(np.arange(start, end), n_candidates[start:end].sum(axis=1))
        right = postings[
            expand_ranges(
                candidate_starts[start:end].ravel(), n_candidates[start:end].ravel()
            )
        ]
        pairs, counts = np.unique(left * n + right, return_counts=True)
        yield *np.divmod(pairs, n), counts + route_bytes
