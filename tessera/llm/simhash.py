"""Near-duplicate documents by SimHash, linked through a Gray-order hierarchical index.

A fingerprint has 64 bits, each the majority of that bit over the XXH64 hashes
of the text's word shingles.  Documents link when their fingerprints differ in
few bits, and linked documents form groups.

The index is searched in two parts.  Its top nodes are masked bit patterns: the
64 bits are cut into bands, and two fingerprints within the distance agree
wholly on at least ``bands - max_bits`` of them, so they share a node.  Spark
deals the nodes out, and splits those that hold very many.  Below a node, fingerprints lie in Gray-code order, where
neighbours share long bit patterns; each run of neighbours keeps its shared
pattern once, and the differences from it, added up on the way down, rule out
whole runs without looking at their fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera.llm.texts import column, each_text, free_name
from tessera.session import materialize
from tessera.sources.tables import load_table

HASH_SEED = 42
# Shingles whose bits are counted together; bounds the memory of a very long text.
_SHINGLES_AT_ONCE = 65_536
# Fingerprints in a run of the index, and runs below an upper node.
_RUN = 32
# Pairs of fingerprint and run, or of fingerprint and node, compared at once.
_PAIRS_AT_ONCE = 32_768
# Fingerprints that a top node holds on average before more bands are used.
_NODE_SIZE = 1_000
# Fingerprints from which a single node is split.
_CROWDED = 20_000
# Columns of what the search of a node returns: a link, or an entry of a smaller node.
_FOUND = ["node", "mask", "fingerprint", "other"]


def simhash(text: str | None, shingle: int) -> int:
    """Fingerprint of one text as an unsigned number; zero if it has no word."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    hashed = xxhash.xxh64_digest
    if len(words) <= shingle:
        return int.from_bytes(hashed(b" ".join(words), HASH_SEED), "big")
    ones, total = np.zeros(64, np.int64), len(words) - shingle + 1
    for start in range(0, total, _SHINGLES_AT_ONCE):
        part = words[start : start + _SHINGLES_AT_ONCE + shingle - 1]
        digests = b"".join([hashed(b" ".join(x), HASH_SEED) for x in zip(*(part[k:] for k in range(shingle)))])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        ones += np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """SimHash of a text column as a bigint that holds the 64 bits.

    A-Z are lower-cased, words end at ASCII white space, and shingles count as
    often as they occur.  A text shorter than a shingle is hashed whole; a null
    text, or one without a word, has fingerprint 0.
    """

    @arrow_udf("long")
    def of_texts(column: pa.Array) -> pa.Array:
        prints = np.array([simhash(x, shingle) for x in each_text(column)], np.uint64)
        return pa.array(prints.view(np.int64))

    return of_texts(text)


def _gray_rank(prints: np.ndarray) -> np.ndarray:
    """Position of each 64-bit pattern in the reflected Gray code."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _shared_bits(starts: np.ndarray, lowest: np.ndarray, highest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of each run: AND and OR of what the runs below share."""
    return np.bitwise_and.reduceat(lowest, starts), np.bitwise_or.reduceat(highest, starts)


def _in_chunks(*arrays: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    for start in range(0, len(arrays[0]), _PAIRS_AT_ONCE):
        yield tuple(a[start : start + _PAIRS_AT_ONCE] for a in arrays)


def _join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the groups of ``a[i]`` and ``b[i]`` the same, smallest root."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(above := root[root], root):
            root[:] = above


def linked_roots(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For distinct fingerprints in Gray order, the position of the first of each linked group."""
    n = len(prints)
    root = np.arange(n)
    runs = np.arange(0, n, _RUN)
    nodes = np.arange(0, len(runs), _RUN)
    all_set, any_set = _shared_bits(runs, prints, prints)
    node_set, node_any = _shared_bits(nodes, all_set, any_set)
    node_mask = ~(node_set ^ node_any)  # bits that are equal in all fingerprints of an upper node
    run_mask = ~(all_set ^ any_set)
    own_mask = run_mask & ~np.repeat(node_mask, _RUN)[: len(runs)]  # bits that a run adds to its node's
    below = np.arange(_RUN)
    for start in range(0, n, _RUN):
        stop = min(start + _RUN, n)
        query = prints[start:stop]
        low, high = np.minimum.reduceat(root, runs), np.maximum.reduceat(root, runs)
        differ = np.bitwise_count((query[:, None] ^ node_set) & node_mask)
        for q, node in _in_chunks(*np.nonzero(differ <= max_bits)):
            run = node[:, None] * _RUN + below
            inside = (run < len(runs)) & (run >= start // _RUN)
            run = np.where(inside, run, 0)
            # A run that is wholly in the fingerprint's own group has nothing to add.
            inside &= (low[run] != high[run]) | (low[run] != root[start + q][:, None])
            so_far = differ[q, node][:, None] + np.bitwise_count((query[q][:, None] ^ all_set[run]) & own_mask[run])
            row, col = np.nonzero(inside & (so_far <= max_bits))
            for q2, r, d in _in_chunks(q[row], run[row, col], so_far[row, col]):
                other = r[:, None] * _RUN + below
                real = (other < n) & (other > (start + q2)[:, None])
                other = np.where(real, other, 0)
                d = d[:, None] + np.bitwise_count((query[q2][:, None] ^ prints[other]) & ~run_mask[r][:, None])
                i, j = np.nonzero(real & (d <= max_bits))
                _join_roots(root, start + q2[i], other[i, j])
    return root


def _bands(bits: list[int], bands: int, equal: int) -> np.ndarray:
    """Masks of all choices of ``equal`` bands, when the bit numbers are cut into ``bands``."""
    edges = [len(bits) * k // bands for k in range(bands + 1)]
    band = [sum(1 << b for b in bits[low:high]) for low, high in zip(edges, edges[1:])]
    return np.array([sum(chosen) for chosen in combinations(band, equal)], np.uint64)


def _top_masks(count: int, max_bits: int) -> np.ndarray:
    """Masks of the index's top nodes, so many that a node holds few of ``count`` fingerprints."""
    for bands in range(max_bits + 1, 65):
        equal = bands - max_bits
        if count >> (64 * equal // bands) <= _NODE_SIZE:
            break
    return _bands([*range(64)], bands, equal)


def _smaller_nodes(prints: np.ndarray, max_bits: int) -> np.ndarray | None:
    """Masks that split a crowded node, from the bits that differ within it; None if these are too few."""
    differing = int(np.bitwise_or.reduce(prints) ^ np.bitwise_and.reduce(prints))
    bits = [b for b in range(64) if differing >> b & 1]
    return _bands(bits, max_bits + 2, 2) if len(bits) >= 2 * (max_bits + 2) else None


def fingerprint_links(prints: DataFrame, max_bits: int, crowded: int = _CROWDED) -> DataFrame:
    """Links (``a``, ``b``) that connect all ``fingerprint`` values within ``max_bits`` of each other.

    ``prints`` holds distinct fingerprints.  Within a top node, each linked
    group is returned as a star around one of its members, not as all its pairs.
    A node of more than ``crowded`` fingerprints is not searched by its task but dealt
    out again, as smaller nodes that also agree on some of the bits that differ within it.
    """
    masks = [F.lit(m).cast("long") for m in _top_masks(prints.count(), max_bits).view(np.int64).tolist()]
    entries = prints.select(F.lit(0).cast("long").alias("node"), F.explode(F.array(*masks)).alias("mask"), "fingerprint")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[c.to_numpy() for c in b.columns] for b in batches]
        if not parts:
            return
        node, mask, own = (np.concatenate(c) for c in zip(*parts))
        own = own.view(np.uint64)
        pattern = own & mask.view(np.uint64)
        order = np.lexsort((_gray_rank(own), pattern, mask, node))
        node, mask, pattern, own = node[order], mask[order], pattern[order], own[order]
        edges = np.flatnonzero((np.diff(node) != 0) | (np.diff(mask) != 0) | (pattern[1:] != pattern[:-1])) + 1
        a, b = [], []
        for start, stop in zip(np.concatenate([[0], edges]), np.concatenate([edges, [len(own)]])):
            held = own[start:stop]
            smaller = _smaller_nodes(held, max_bits) if len(held) > crowded else None
            if smaller is not None:
                name = xxhash.xxh64_intdigest(np.array([node[start], mask[start], pattern[start].view(np.int64)]).tobytes())
                name = np.uint64(name).view(np.int64)
                for m in smaller.view(np.int64):
                    columns = [pa.array(np.full(len(held), x)) for x in (name, m)]
                    yield pa.record_batch([*columns, pa.array(held.view(np.int64)), pa.nulls(len(held), pa.int64())], names=_FOUND)
            elif len(held) > 1:
                root = linked_roots(held, max_bits)
                member = np.flatnonzero(root != np.arange(len(held)))
                a.append(held[member])
                b.append(held[root[member]])
        if a:
            a, b = (pa.array(np.concatenate(x).view(np.int64)) for x in (a, b))
            yield pa.record_batch([pa.nulls(len(a), pa.int64()), pa.nulls(len(a), pa.int64()), a, b], names=_FOUND)

    links = None
    while True:
        dealt = entries.repartition("node", "mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
        found = materialize(dealt.mapInArrow(search, ", ".join(f"{c} long" for c in _FOUND)), "found")
        some = found.where("other is not null").select(F.col("fingerprint").alias("a"), F.col("other").alias("b"))
        links = some if links is None else links.union(some)
        entries = found.where("other is null").select("node", "mask", "fingerprint")
        if entries.isEmpty():
            return links.distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and smallest reachable ``root`` of every node in the links (``a``, ``b``).

    Alternates two star steps until only stars are left: every node hands its larger
    neighbours, then its smaller ones, to the smallest.  Each step writes its
    links, which cuts the lineage and lets Spark split a node with very many.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    done = False
    while not done:
        both = links.union(links.select("b", "a"))
        smallest = materialize(both.groupBy("a").agg(F.least(F.min("b"), "a").alias("root")), "smallest")
        larger = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        larger = materialize(larger.distinct(), "links")
        smallest = materialize(larger.groupBy("a").agg(F.min("b").alias("root")), "smallest")
        smaller = larger.join(smallest, "a").where("b <> root").select("b", "root").union(smallest)
        links = materialize(smaller.toDF("a", "b").distinct(), "links")
        # Done when every node has one link and no root has a root itself.
        places = links.select("a").union(links.select("b").distinct())
        done = places.groupBy("a").count().where("count > 1").isEmpty()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def similarity_groups(prints: DataFrame, id_col: str = "doc_id", max_bits: int = 4) -> DataFrame:
    """Add ``component_id``: the smallest id that links reach from the row's ``fingerprint``.

    ``prints`` has an id and a bigint ``fingerprint``.  Equal fingerprints are
    linked; a row that links to none keeps its own id.  Null ids count only
    where a group has no other.  Fingerprint copies are merged before the
    search, so their number does not matter.  ``prints`` is read several times:
    pass a written table.
    """
    distinct = materialize(
        prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"), F.count(F.lit(1)).alias("copies")), "prints"
    )
    roots = materialize(connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits)), "roots")
    linked = materialize(distinct.join(roots, distinct.fingerprint == roots.node, "left"), "linked")
    ids = linked.where("root is not null").groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = linked.where("root is not null").select("node", "root").join(ids, "root").select("node", "component_id")
    copies = linked.where("root is null and copies > 1").select("fingerprint", "first_id")
    named = materialize(named.union(copies), "components")
    return prints.join(named, prints.fingerprint == named.node, "left").select(
        *[prints[f"`{c}`"] for c in prints.columns if c.lower() != "component_id"],
        F.coalesce("component_id", prints[id_col]).alias("component_id"),
    )


def keep_one_per_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """The documents with one left of each near-duplicate group: that with the smallest id.

    Rows that share this id are told apart by their place in the table; one of
    them stays.  Documents with null or empty texts are copies of each other.
    """
    row, print_name = free_name(docs.columns, "row_no"), free_name(docs.columns, "fingerprint")
    numbered = materialize(
        docs.withColumns({row: F.monotonically_increasing_id(), print_name: fingerprint(column(text_col), shingle)}),
        "fingerprinted",
    )
    prints = numbered.select(F.col(row).alias("row"), column(id_col).alias("id"), F.col(print_name).alias("fingerprint"))
    # Rows take part by their rank in (id, place), so that the smallest is one row.
    prints = prints.select("fingerprint", F.struct(F.col("id").isNull().alias("none"), "id", "row").alias("key"))
    grouped = similarity_groups(prints, "key", max_bits)
    lost = grouped.where("component_id <> key").select(F.col("key.row").alias(row))
    return numbered.join(lost, row, "left_anti").drop(row, print_name)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = load_table(spark, sf_dir, "documents")
    prints = materialize(docs.select("doc_id", fingerprint(F.col("text"), 4).alias("fingerprint")), "fingerprints")
    return similarity_groups(prints, "doc_id", 4).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
