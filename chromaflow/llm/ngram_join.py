"""Groups of documents whose five-word shingles overlap by a given Jaccard similarity, found exactly.

Candidates come from PartEnum signatures.  The hash domain of shingles is partitioned, and a signature is what a
set holds in one part.  Two sets of similar size that reach the similarity differ in at most ``k`` shingles, so of
``k + 1 + t`` parts they share at least ``t + 1``.  Of its signatures each set uses the ``k + 1`` that hold most
shingles, in an order that is the same for all sets; one of the shared signatures is then always used by both, and
signatures with few or no shingles, which unrelated sets share by chance, mostly drop out.  Sets are compared
within bands of size; a set near the top of its band also takes part in the next one.

Sets that share a signature are compared by parity bitmaps: the number of differing bits never exceeds the number
of differing shingles, so a pair with too many is no match.  The few pairs that remain are checked on their full
sets.  This runs twice.  First every set is checked against one partner only, which already joins most groups;
then all remaining pairs between different groups are, so no link between groups is missed, while a group of
thousands of near copies is never expanded into all of its pairs.  Where very many sets share a signature, the first
time compares them with one block of them, and the second time the sets outside the largest group with all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chromaflow.llm.shingles import mix, shingle_sets
from chromaflow.operators.graph import components
from chromaflow.session import new_work_dir

BAND_RATIO = 1.5
# Signatures a task keeps before passing them on, signatures a group of partitions holds, and rows compared at once.
FLUSH = 1_000_000
SIGNATURES_PER_PART = 1_500_000
ROWS_PER_PART = 250_000
# Sets that share one signature are compared in pairs of blocks of about this size.
BLOCK = 1024
# What a cell is for: both comparisons, only the first one, or the list of all sets that share a signature.
BOTH, FIRST, LIST = range(3)
HUB_PARTS = 4
# Up to so many document keys (a few MB) are broadcast to find their texts; more are joined by a shuffle.
BROADCAST_KEYS = 500_000


def band_tops(largest: int, percent: int) -> list[int]:
    """Largest set size of each band, up to one that holds ``largest``; sets that can match lie in one band or in neighbouring ones."""
    tops = [1]
    while tops[-1] < largest:
        tops.append(max(tops[-1] + 1, int(tops[-1] * BAND_RATIO), 100 * tops[-1] // percent))
    return tops


def set_hash(shingles: np.ndarray) -> int:
    return int(mix(np.array([shingles.sum(dtype=np.uint64) ^ np.uint64(len(shingles))], dtype=np.uint64)).view(np.int64)[0])


def parity_bits(shingles: np.ndarray) -> bytes:
    """A bitmap of 2 to 4 bits a shingle (a power of two words) in which every shingle flips one bit."""
    words = 1 << max(0, int(-(-2 * len(shingles) // 64) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(words * 64 - 1)).astype(np.int64), minlength=words * 64) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The signatures that a non-empty set uses in its own band and, if it can match larger sets, in the next one."""
    n, found = len(shingles), []
    tops = band_tops(n + 1, percent)
    band = next(i for i, top in enumerate(tops) if top >= n)
    views = [(band, tops[band])]
    if 100 * n >= percent * (tops[band] + 1):
        views.append((band + 1, band_tops(tops[band] + 1, percent)[-1]))
    for view, top in views:
        differ = (100 - percent) * 2 * top // (100 + percent)
        spare = differ // 4
        parts = differ + 1 + spare
        bounds = np.searchsorted(shingles >> np.uint64(32), (np.arange(parts + 1, dtype=np.uint64) << np.uint64(32)) // np.uint64(parts))
        held = np.diff(bounds)
        content = np.zeros(parts, dtype=np.uint64)
        full = np.flatnonzero(held)
        content[full] = np.add.reduceat(shingles, bounds[full])
        label = np.arange(parts, dtype=np.uint64) + np.uint64(view << 40)
        sign = mix(mix(content) + mix(label))
        found.append(sign[np.lexsort((sign, held))[spare:]])
    return np.concatenate(found)


def describe_sets(df: DataFrame, key: str, text: str) -> DataFrame:
    """``(key, n, node, bits)``: size, hash and parity bitmap of each document's shingle set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), set_hash(s), parity_bits(s)) if len(s) else (0, None, None) for s in shingle_sets(batch.column("text"))]
            n, node, bits = map(list, zip(*rows)) if rows else ([], [], [])
            yield pa.record_batch([batch.column("key"), pa.array(n, pa.int64()), pa.array(node, pa.int64()), pa.array(bits, pa.binary())],
                                  ["key", "n", "node", "bits"])

    rows = df.select(df[key].alias("key"), df[text].alias("text"))
    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, n bigint, node bigint, bits binary")


def shared_signatures(df: DataFrame, text: str, percent: int, parts: int) -> DataFrame:
    """``(cell, hub, node, use)``: the sets that share a signature, at most two blocks of them to a cell.

    More sets than that are given as cells of the first block with each other one, and as a list under the signature.
    ``hub`` is the same for most cells of a group of near copies, so cells with much the same sets can be kept together.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        found, nodes, held = [], [], 0

        def passed_on() -> pa.RecordBatch:
            signs = np.concatenate(found)
            pairs = np.stack([signs, np.repeat(np.array(nodes, dtype=np.int64).view(np.uint64), [len(f) for f in found])], 1)
            part = (signs % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            bounds = np.searchsorted(part[order], np.arange(parts + 1))
            full = np.flatnonzero(np.diff(bounds))
            return pa.record_batch([pa.array(full.astype(np.int32)), pa.array([pairs[order[bounds[p]:bounds[p + 1]]].tobytes() for p in full], pa.binary())],
                                   ["part", "pairs"])

        for batch in batches:
            for shingles in shingle_sets(batch.column("text")):
                if not len(shingles) or (node := set_hash(shingles)) in seen:
                    continue
                seen.add(node)
                found.append(signatures(shingles, percent))
                nodes.append(node)
                held += len(found[-1])
                if held >= FLUSH:
                    yield passed_on()
                    seen, found, nodes, held = set(), [], [], 0
        if found:
            yield passed_on()

    def meet(table: pa.Table) -> pa.Table:
        pairs = np.frombuffer(b"".join(table["pairs"].to_pylist()), dtype=np.uint64).reshape(-1, 2)
        pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
        pairs = pairs[np.concatenate(([True], (pairs[1:] != pairs[:-1]).any(1)))]  # copies of one set from several tasks
        starts = np.flatnonzero(np.concatenate(([True], pairs[1:, 0] != pairs[:-1, 0])))
        lengths = np.diff(np.append(starts, len(pairs)))
        small = np.repeat((lengths > 1) & (lengths <= 2 * BLOCK), lengths)
        cells, nodes, uses = [pairs[small, 0]], [pairs[small, 1]], [np.full(small.sum(), BOTH)]
        for start, length in zip(starts[lengths > 2 * BLOCK], lengths[lengths > 2 * BLOCK]):
            sign, sets = pairs[start:start + 1, 0], pairs[start:start + length, 1]
            first, *others = np.array_split(sets, -(-length // BLOCK))
            for j, other in enumerate(others):
                cells.append(np.repeat(mix(sign + np.uint64(j)), len(first) + len(other)))
                nodes += [first, other]
            uses.append(np.full(len(first) * len(others) + length - len(first), FIRST))
            cells.append(np.repeat(sign, length))
            nodes.append(sets)
            uses.append(np.full(length, LIST))
        cells, nodes, uses = np.concatenate(cells), np.concatenate(nodes), np.concatenate(uses)
        starts = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1]))) if len(cells) else np.zeros(0, dtype=int)
        hubs = np.repeat(nodes[starts], np.diff(np.append(starts, len(cells))))  # nodes of a cell are in order
        hubs = np.where(uses == BOTH, hubs, cells)  # large cells are spread one by one
        return pa.table({"cell": cells.view(np.int64), "hub": hubs.view(np.int64), "node": nodes.view(np.int64), "use": uses.astype(np.int32)})

    packed = df.select(df[text].alias("text")).mapInArrow(sign, "part int, pairs binary")
    return packed.groupBy("part").applyInArrow(meet, "cell bigint, hub bigint, node bigint, use int")


def cells_between_groups(shared: DataFrame, sets: DataFrame) -> DataFrame:
    """``(cell, hub, node)``: cells in which all listed sets that share a signature but not a group meet.

    Of each signature's sets, those outside its largest group meet all others, block by block.
    """
    listed = shared.where(F.col("use") == LIST).select(F.col("cell").alias("sign"), "node").join(sets.select("node", "grp"), "node")
    sizes = (listed.groupBy("sign", "grp").agg(F.count("*").alias("n"))
             .groupBy("sign").agg(F.max_by("grp", F.struct("n", "grp")).alias("main"), F.max("n").alias("most"), F.sum("n").alias("n"))
             .where("n > most").select("sign", "main", F.ceil(F.col("most") / BLOCK).alias("inner"), F.ceil((F.col("n") - F.col("most")) / BLOCK).alias("outer")))
    is_main = F.col("grp") == F.col("main")
    own = F.pmod(F.xxhash64("node"), F.when(is_main, F.col("inner")).otherwise(F.col("outer")))

    def met(blocks: str, cell: Callable[[Column], Column]) -> Column:
        return F.transform(F.sequence(F.lit(0).cast("bigint"), F.col(blocks) - 1), cell)

    with_main = met("inner", lambda x: F.xxhash64("sign", F.lit(0), "own", x))
    with_outer = met("outer", lambda x: F.xxhash64("sign", F.lit(1), F.least("own", x), F.greatest("own", x)))
    cells = F.when(is_main, met("outer", lambda x: F.xxhash64("sign", F.lit(0), x, "own"))).otherwise(F.concat(with_main, with_outer))
    return (listed.join(sizes, "sign").withColumn("own", own).select("node", F.explode(cells).alias("cell"))
            .select("cell", F.col("cell").alias("hub"), "node"))


def close_pairs(cell: np.ndarray, at: np.ndarray, n: np.ndarray, group: np.ndarray, bits: list[bytes], percent: int) -> np.ndarray:
    """Pairs of set numbers (rows i < j) that share a cell, lie in different groups and may reach the similarity.

    ``at`` gives the set number of each row of ``cell``; ``n``, ``group`` and ``bits`` describe the sets.
    """
    width = np.array([len(b) // 8 for b in bits])
    tables = {}
    for w in np.unique(width).tolist():
        # bitmaps of w words, and those of 2w words folded in half, which keeps them parity bitmaps
        own, wide = np.flatnonzero(width == w), np.flatnonzero(width == 2 * w)
        row = np.zeros(len(bits), dtype=np.int64)
        row[own], row[wide] = np.arange(len(own)), len(own) + np.arange(len(wide))
        whole = np.frombuffer(b"".join([bits[i] for i in own]), dtype=np.uint64).reshape(-1, w)
        halves = np.frombuffer(b"".join([bits[i] for i in wide]), dtype=np.uint64).reshape(-1, 2, w)
        tables[w] = row, np.concatenate([whole, halves[:, 0] ^ halves[:, 1]])
    order = np.lexsort((at, cell))
    cell, at = cell[order], at[order]
    starts = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
    lengths = np.diff(np.append(starts, len(cell)))
    found = [np.zeros(0, dtype=np.int64)]
    for length in np.unique(lengths[lengths > 1]).tolist():
        first, second = np.triu_indices(length, 1)
        runs = starts[lengths == length]
        for some in np.array_split(runs, max(1, len(runs) * len(first) // 1_000_000)):
            i, j = at[some[:, None] + first].ravel(), at[some[:, None] + second].ravel()
            keep = (group[i] != group[j]) & (100 * np.minimum(n[i], n[j]) >= percent * np.maximum(n[i], n[j]))
            i, j = i[keep], j[keep]
            least = np.minimum(width[i], width[j])
            for w in np.unique(least).tolist():
                row, table = tables[w]
                a, b = i[least == w], j[least == w]
                for lo in range(0, len(a), 4_000_000 // w + 1):
                    x, y = a[lo:lo + 4_000_000 // w + 1], b[lo:lo + 4_000_000 // w + 1]
                    differ = np.bitwise_count(table[row[x]] ^ table[row[y]]).sum(1, dtype=np.int64)
                    close = (100 + percent) * differ <= (100 - percent) * (n[x] + n[y])
                    found.append(np.unique(x[close] * len(n) + y[close]))
    pairs = np.unique(np.concatenate(found))
    return np.stack([pairs // len(n), pairs % len(n)], 1)


def candidate_links(shared: DataFrame, sets: DataFrame, parts: int, percent: int, one_each: bool) -> DataFrame:
    """``(a, b)``: pairs of sets in different groups whose bitmaps allow the similarity.

    ``sets`` has ``node, first, n, bits, grp``.  With ``one_each`` a set is paired only with the partner whose first
    document comes earliest.
    """
    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("first")
        nodes = right["node"].to_numpy()
        order = np.argsort(nodes)
        at = order[np.searchsorted(nodes[order], left["node"].to_numpy())]
        pairs = close_pairs(left["cell"].to_numpy(), at, right["n"].to_numpy(), right["grp"].to_numpy(), right["bits"].to_pylist(), percent)
        if one_each:  # pairs are in the order of their first set
            pairs = pairs[np.unique(pairs[:, 1], return_index=True)[1]]
        return pa.table({"a": nodes[pairs[:, 0]], "b": nodes[pairs[:, 1]]})

    # a hub's cells go to a few parts, not to one, as a group of near copies can be large
    part = F.pmod(F.xxhash64("hub", F.pmod("cell", F.lit(HUB_PARTS))), F.lit(parts)).cast("int")
    rows = shared.select("cell", "node", part.alias("part"))
    wanted = (rows.select("part", "node").distinct().join(sets, "node")
              .select(*(F.col(c).alias(c) for c in ("part", "node", "first", "n", "bits", "grp"))))
    found = rows.groupBy("part").cogroup(wanted.groupBy("part")).applyInArrow(compare, "a bigint, b bigint")
    return found.distinct()


def verified(links: DataFrame, df: DataFrame, sets: DataFrame, percent: int, key: str, text: str) -> DataFrame:
    """The rows of ``links`` whose shingle sets reach the similarity, checked on the texts of one document each."""
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s for s in shingle_sets(batch.column("text"))]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            values = pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64))
            nodes = pa.array([set_hash(s) if len(s) else None for s in found], pa.int64())
            yield pa.record_batch([nodes, pa.ListArray.from_arrays(pa.array(ends), values)], ["node", "shingles"])

    nodes = links.select(F.col("a").alias("node")).union(links.select(F.col("b").alias("node"))).distinct()
    keys = nodes.join(sets, "node").select(F.col("first").alias("key")).distinct()
    keys = F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys
    texts = df.select(df[key].alias("key"), df[text].alias("text")).join(keys, "key", "left_semi")
    full = texts.select("text").mapInArrow(shingles, "node bigint, shingles array<bigint>").join(nodes, "node", "left_semi").dropDuplicates(["node"])
    both = (links.join(full.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
            .join(full.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b"))
    common = F.size(F.array_intersect("x", "y"))
    return both.where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b")


def similar_groups(df: DataFrame, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_shingles, component_id)`` for every row of ``df``.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``percent`` %;
    ``component_id`` is the smallest key that links lead to, the document's own included.  A text with one to four
    words has its whole word sequence as its only shingle.  NULL texts and texts without words have no shingles and
    no links.  Rows with a NULL key take no part and get a NULL component.  Repeated keys give repeated rows.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "ngram-join")

    def written(name: str, table: DataFrame) -> DataFrame:
        table.write.option("compression", "zstd").parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    members = written("members", describe_sets(df, key, text))
    sets = written("sets", members.where("node is not null and key is not null").groupBy("node")
                   .agg(F.min("key").alias("first"), F.first("n").alias("n"), F.first("bits").alias("bits")))
    total = sets.agg(F.sum("n")).first()[0] or 0
    shared = written("shared", shared_signatures(df.where(df[key].isNotNull()), text, percent, 1 + total // (2 * SIGNATURES_PER_PART)))
    parts = 1 + shared.count() // ROWS_PER_PART
    near = written("near", verified(written("near-candidates", candidate_links(shared.where(F.col("use") != LIST), sets.withColumn("grp", F.col("node")), parts, percent, True)),
                                    df, sets, percent, key, text))
    groups = components(near, "a", "b")
    grouped = sets.join(groups, "node", "left").select("node", "first", "n", "bits", F.coalesce("component", "node").alias("grp"))
    large = written("between-cells", cells_between_groups(shared, grouped))
    rest = shared.where(F.col("use") == BOTH).select("cell", "hub", "node").union(large)
    between = written("between-candidates", candidate_links(rest, grouped, parts + large.count() // ROWS_PER_PART, percent, False))
    links = near.union(verified(between, df, sets, percent, key, text))
    final = sets.select("node", "first").join(components(links, "a", "b"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = final.join(final.groupBy("component").agg(F.min("first").alias("component_id")), "component").select("node", "component_id")
    return (members.join(named, "node", "left")
            .select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id")))


def keep_one_of_each_group(df: DataFrame, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``df`` whose document has the smallest key of its group, with all their columns.

    Of rows that repeat a key one stays; rows with a NULL key all stay.
    """
    groups = similar_groups(df, percent, key, text)
    first = groups.where(groups[key] == groups["component_id"]).select(groups[key].alias("_first")).distinct()
    return (df.join(first, df[key] == first["_first"], "left_semi").dropDuplicates([key])
            .unionByName(df.where(df[key].isNull())))
