"""Near-duplicate documents: an exact Jaccard self-join on word shingles with adaptive prefixes.

Two documents link when their sets of distinct `width`-word shingles overlap
by at least `percent` % of their union.  Documents with equal sets form one
node.  All nodes order their shingles alike, rare ones first.  If two linked
nodes each keep their first `size - overlap + l` shingles, they share at
least `l` of them.  Each node picks the `l` that is estimated to cost it the
fewest comparisons: a node with frequent shingles in its prefix takes a
longer one and asks for more matches (adaptive multi-match prefixes).

Groups of near copies would give all their pairs.  Only links that join two
components matter for the result, so candidates are checked in two steps:

1. Every node is compared with the first node of each prefix shingle it has.
   The number of such pairs grows with the number of prefix rows.  Nodes with
   few rare shingles come first: the text that others were copied from has
   fewer of its own than copies with changes, and links with most of them.
2. Nodes that share prefix shingles, but are still in different components,
   are paired, and compared if they share as many as one of them asks for.

In both steps a shingle only makes a pair if it can be the first that linked
nodes share: all they have in common must come from there on, so both need
enough shingles ahead (positional filter).  This keeps groups of texts that
are almost near copies from giving all their pairs.

Most prefix shingles belong to a single node and can't make a pair.  So a
first pass moves four bytes of each, and only those that recur are joined with
their nodes.  They are marked in a table of fixed size; shingles that share an
entry are joined needlessly, but none that recurs is left out.

No link between components is lost, and there is no limit on candidates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.llm.arrow_text import WHITE_SPACE, byte_table, mix, run_hashes, runs, shingle_sets, text_blocks
from stayflow.llm.components import connected_components
from stayflow.llm.rows import broadcast_if_short, row_key, text_of
from stayflow.session import persist_shared

WIDTH = 5
PERCENT = 80
#: A shingle is frequent if it makes up at least this share of all shingles that recur within a task,
#: so there are at most 2**20 frequent ones, 16 MB.
FREQUENT_SHARE = 2.0 ** -20
MOST_MATCHES = 16
#: What it costs to compare two nodes, in rows of the join.
COMPARISON = 5
#: Shingles that a task holds before it counts those that recur.
COUNT_AT = 4_000_000
BLOCK_BYTES = 1 << 19
#: The table of recurring prefix shingles has 2**MARK_BITS entries of one bit, 16 MB, in 2**PART_BITS parts.
MARK_BITS = 27
PART_BITS = 12
#: Prefix shingles that a task holds before it deals them to the parts.
DEAL_AT = 1_000_000

_WORD = ~byte_table(WHITE_SPACE)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _sets(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], np.ndarray]]:
    """Rows, shingle sets and the sets' 16-byte fingerprints, block by block."""
    for rows, data, offsets in text_blocks(batches, "_text", BLOCK_BYTES):
        starts, ends, bounds = runs(data, offsets, _WORD)
        sets = shingle_sets(run_hashes(_LOWER[data], starts, ends), bounds, width)
        prints = np.array([(s.sum(), mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum()) for s in sets], np.uint64).reshape(-1, 2)
        yield rows, sets, prints


def _binary(prints: np.ndarray) -> pa.Array:
    n = len(prints)
    return pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(np.arange(0, 16 * n + 1, 16, dtype=np.int32)),
                                                  pa.py_buffer(np.ascontiguousarray(prints))])


def _prints(column: pa.Array) -> np.ndarray:
    return np.frombuffer(column.buffers()[2], np.uint64)[2 * column.offset:2 * (column.offset + len(column))].reshape(-1, 2)


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _fingerprints(width: int):
    """Rows (_id, _row, n_shingles, node) of documents, and rows (shingle, copies) of shingles that recur among a task's nodes."""

    def run(batches):
        seen, held = set(), []

        def recurring():
            ordered = np.concatenate(held)
            held.clear()
            ordered.sort()
            values, more = np.unique(ordered[1:][ordered[1:] == ordered[:-1]], return_counts=True)
            n = len(values)
            return pa.RecordBatch.from_arrays([pa.nulls(n, ids[0]), pa.nulls(n, pa.binary()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary()),
                                               _signed(values), pa.array(more + 1)], names)

        names, ids = ["_id", "_row", "n_shingles", "node", "shingle", "copies"], []
        for rows, sets, prints in _sets(batches, width):
            n = len(sets)
            ids[:] = [rows.column("_id").type]
            yield pa.RecordBatch.from_arrays([rows.column("_id"), rows.column("_row"), pa.array([len(s) for s in sets], pa.int64()),
                                              _binary(prints), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64())], names)
            for key, shingles in zip(map(bytes, prints), sets):
                if key not in seen:
                    seen.add(key)
                    held.append(shingles)
            if sum(map(len, held)) > COUNT_AT:
                yield recurring()
        if held:
            yield recurring()

    return run


def _prefix(shingles: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The prefix that a node gives to the join, and how many matches it asks for."""
    n = len(shingles)
    overlap = -(-percent * n // 100)
    base = n - overlap + 1
    if not counts.any():
        return shingles[:base], 1
    order = np.argsort(counts, kind="stable")
    most = min(MOST_MATCHES, overlap)
    partners = np.cumsum(counts[order[:base + most - 1]])[base - 1:]
    # Each partner costs a row for each shared shingle; at most partners / matches nodes can have that many matches and are compared.
    matches = int(np.argmin(partners * (1 + COMPARISON / np.arange(1, most + 1)))) + 1
    return shingles[order[:base + matches - 1]], matches


def _node_prefixes(batches: Iterable[pa.RecordBatch], width: int, percent: int, frequent: tuple[np.ndarray, np.ndarray]):
    """For each block, its new nodes: fingerprints, set sizes, prefixes, matches asked for, and how many in a thousand of the shingles are not frequent."""
    values, counts = frequent
    seen = set()
    for _, sets, prints in _sets(batches, width):
        new = []
        for i, key in enumerate(map(bytes, prints)):
            if key not in seen and len(sets[i]):
                seen.add(key)
                new.append(i)
        if not new:
            continue
        flat = np.concatenate([sets[i] for i in new])
        at = np.minimum(np.searchsorted(values, flat), max(0, len(values) - 1))
        known = np.where(values[at] == flat, counts[at], 0) if len(values) else np.zeros(len(flat), np.int64)
        sizes = np.array([len(sets[i]) for i in new])
        known = np.split(known, np.cumsum(sizes)[:-1])
        prefixes, matches = zip(*(_prefix(sets[i], c, percent) for i, c in zip(new, known)))
        yield prints[new], sizes, prefixes, np.array(matches), np.array([1000 * np.count_nonzero(c == 0) // len(c) for c in known])


def _prefix_parts(width: int, percent: int, frequent):
    """Rows (part, shingles): the first bits of prefix shingles, and the next 32 bits of all that begin with them."""

    def run(batches):
        held, size = [], 0

        def parts():
            ordered = np.concatenate(held)
            held.clear()
            ordered.sort()
            first = np.searchsorted(ordered, np.arange(1, 1 << PART_BITS, dtype=np.uint64) << np.uint64(64 - PART_BITS))
            dealt = {part: x.tobytes() for part, x in enumerate(np.split((ordered >> np.uint64(32 - PART_BITS)).astype(np.uint32), first)) if len(x)}
            return pa.RecordBatch.from_arrays([pa.array(list(dealt), pa.int32()), pa.array(list(dealt.values()), pa.binary())], ["part", "shingles"])

        for _, _, prefixes, _, _ in _node_prefixes(batches, width, percent, frequent.value):
            held += prefixes
            size += sum(map(len, prefixes))
            if size > DEAL_AT:
                yield parts()
                size = 0
        if held:
            yield parts()

    return run


def _recurring(batches):
    """From rows (part, shingles) sorted by part, each part's marks of the shingles that are there more than once."""
    part, held = None, []

    def marks():
        values, counts = np.unique(np.concatenate([np.frombuffer(x, np.uint32) for x in held]), return_counts=True)
        table = np.zeros(1 << (MARK_BITS - PART_BITS), bool)
        table[values[counts > 1] >> np.uint32(32 - MARK_BITS + PART_BITS)] = True
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(table).tobytes()], pa.binary())], ["part", "marks"])

    for batch in batches:
        for row in zip(batch.column("part").to_pylist(), batch.column("shingles").to_pylist()):
            if row[0] != part and held:
                yield marks()
                held = []
            part = row[0]
            held.append(row[1])
    if held:
        yield marks()


def _recurring_marks(texts: DataFrame, width: int, percent: int, frequent) -> np.ndarray:
    """The table of prefix shingles that recur, as packed bits."""
    table = np.zeros((1 << PART_BITS, 1 << (MARK_BITS - PART_BITS - 3)), np.uint8)
    found = (texts.mapInArrow(_prefix_parts(width, percent, frequent), "part int, shingles binary")
             .repartition("part").sortWithinPartitions("part").mapInArrow(_recurring, "part int, marks binary")).toArrow()
    for part, marks in zip(found.column("part").to_pylist(), found.column("marks")):
        table[part] = np.frombuffer(marks.as_buffer(), np.uint8)
    return table.ravel()


def _prefixes(width: int, percent: int, frequent, recurring):
    """Rows (shingle, node, size, matches, ahead, own): what may recur of each node's prefix.

    `ahead` is the number of its shingles from this one on, `own` how many in a thousand of its shingles are not frequent.
    """

    def run(batches):
        marks = recurring.value
        for prints, sizes, prefixes, matches, own in _node_prefixes(batches, width, percent, frequent.value):
            times = [len(p) for p in prefixes]
            shingles = np.concatenate(prefixes)
            ahead = np.concatenate([n - np.arange(t) for n, t in zip(sizes, times)])
            entry = shingles >> np.uint64(64 - MARK_BITS)
            kept = np.flatnonzero(marks[entry >> np.uint64(3)] >> (np.uint64(7) - (entry & np.uint64(7))).astype(np.uint8) & 1)
            node = np.repeat(np.arange(len(sizes)), times)[kept]
            yield pa.RecordBatch.from_arrays([_signed(shingles[kept]), _binary(prints[node]), *(pa.array(x.astype(np.int64)) for x in (sizes[node], matches[node], ahead[kept], own[node]))],
                                             ["shingle", "node", "size", "matches", "ahead", "own"])

    return run


def _shared(batches):
    """From rows sorted by shingle, `own` and node, those whose shingle several nodes have, with the first of these nodes.

    `alone` marks rows that are known to share their shingle with the first node only.
    Keeps one row between batches, however many nodes share a shingle.
    """
    held = None  # the last row, the first row of its shingle, whether it has been given out
    for batch in batches:
        if not len(batch):
            continue
        token = batch.column("shingle").to_numpy()
        rest = np.column_stack([_prints(batch.column("node")), *(batch.column(c).to_numpy().view(np.uint64) for c in ("size", "matches", "ahead"))])
        given = False
        if held is not None:
            token, rest, given = np.concatenate([held[0], token]), np.concatenate([held[1], rest]), held[3]
        new = np.concatenate([[True], (token[1:] != token[:-1]) | (rest[1:, :2] != rest[:-1, :2]).any(axis=1)])
        token, rest = token[new], rest[new]
        same = np.concatenate([[False], token[1:] == token[:-1]])
        head = np.maximum.accumulate(np.where(same, 0, np.arange(len(token))))
        first = rest[head]
        if held is not None:
            same[0] = given
            first[head == 0] = held[2]
        out = same | np.concatenate([same[1:], [False]])
        alone = same & ~np.concatenate([[True], same[:-1]]) & ~np.concatenate([same[1:], [True]])
        last_given = bool(out[-1])
        if held is not None and given:
            out[0] = False
        held = (token[-1:], rest[-1:], first[-1:], last_given)
        yield pa.RecordBatch.from_arrays(
            [pa.array(token[out]), _binary(rest[out, :2]), *(pa.array(rest[out, k].view(np.int64)) for k in (2, 3, 4)),
             _binary(first[out, :2]), *(pa.array(first[out, k].view(np.int64)) for k in (2, 4)), pa.array(alone[out])],
            ["shingle", "node", "size", "matches", "ahead", "head", "head_size", "head_ahead", "alone"])


def _can_be_first(ahead: str, other_ahead: str, size: str, other_size: str, percent: int) -> Column:
    """A shared shingle can be the first one of linked sets: as many as they must share, percent / (100 + percent) of both sizes together, are ahead."""
    return F.least(ahead, other_ahead) * (100 + percent) >= (F.col(size) + F.col(other_size)) * percent


def _open_pairs(pairs: DataFrame, shared: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) that share as many prefix shingles as one of them asks for and can still overlap enough.

    All that two nodes share is in both prefixes or after the end of the prefix that ends first.
    """
    nodes = persist_shared(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    rest = F.ceil(F.col("size") * percent / 100) - F.col("matches")
    prefixes = (shared.join(broadcast_if_short(nodes), "node", "left_semi").groupBy("node", "size", "matches").agg(F.collect_list("shingle").alias("prefix"))
                .select("node", "prefix", "matches", "size", rest.alias("rest")))
    common = F.size(F.array_intersect("_p", "_q"))
    return (pairs.join(prefixes.toDF("a", "_p", "_k", "_m", "_x"), "a").join(prefixes.toDF("b", "_q", "_l", "_n", "_y"), "b")
            .where((common >= F.least("_k", "_l")) & ((common + F.greatest("_x", "_y")) * (100 + percent) >= (F.col("_m") + F.col("_n")) * percent))
            .select("a", "b"))


def _linked(pairs: DataFrame, shared: DataFrame, texts: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Those pairs (a, b) of nodes whose shingle sets overlap enough.

    Texts are moved only for pairs whose prefixes leave it open; they are smaller than their sets.
    """

    def run(batches):
        for batch in batches:
            sides = [chain.from_iterable(sets for _, sets, _ in _sets([pa.RecordBatch.from_arrays([batch.column(c)], ["_text"])], width)) for c in ("_x", "_y")]
            linked = []
            for x, y in zip(*sides):
                common = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(common * 100 >= (len(x) + len(y) - common) * percent)
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    pairs = persist_shared(_open_pairs(pairs, shared, percent))
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    rows = persist_shared(members.join(wanted, "node", "left_semi").groupBy("node").agg(F.min("_row").alias("_row")))
    sides = texts.join(broadcast_if_short(rows), "_row").groupBy("node").agg(F.first("_text").alias("_text"))
    return (pairs.join(sides.toDF("a", "_x"), "a").join(sides.toDF("b", "_y"), "b").select("a", "b", "_x", "_y")
            .mapInArrow(run, "a binary, b binary"))


def _first_pairs(shared: DataFrame, percent: int) -> DataFrame:
    """Each node with the first node of each prefix shingle it has."""
    return (shared.where(F.col("node") != F.col("head")).where(_can_be_first("ahead", "head_ahead", "size", "head_size", percent))
            .select(F.col("node").alias("a"), F.col("head").alias("b")).distinct())


def _pairs_across(shared: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes of different components that share a prefix shingle.

    The first node of a shingle has been compared with all others there, so its row is left out.
    """
    rows = (shared.where((F.col("node") != F.col("head")) & ~F.col("alone") & (F.col("ahead") * 100 >= F.col("size") * percent))
            .join(broadcast_if_short(components), "node", "left").select("shingle", "node", "size", "ahead", F.coalesce("component", "node").alias("component")))
    mixed = persist_shared(rows.groupBy("shingle").agg(F.min("component").alias("_c"), F.max("component").alias("_d")).where("_c <> _d").select("shingle"))
    rows = persist_shared(rows.join(broadcast_if_short(mixed), "shingle", "left_semi"))
    groups = rows.groupBy("shingle", "component").agg(F.min("size").alias("size"), F.max("ahead").alias("ahead"))
    meeting = (groups.toDF("shingle", "_c", "_m", "_x").join(groups.toDF("shingle", "_d", "_n", "_y"), "shingle")
               .where(F.col("_c") < F.col("_d")).where(_can_be_first("_x", "_y", "_m", "_n", percent)).select("shingle", "_c", "_d"))
    one = rows.select("shingle", F.col("component").alias("_c"), F.col("node").alias("a"), F.col("size").alias("_m"), F.col("ahead").alias("_x"))
    two = rows.select("shingle", F.col("component").alias("_d"), F.col("node").alias("b"), F.col("size").alias("_n"), F.col("ahead").alias("_y"))
    return (meeting.join(one, ["shingle", "_c"]).join(two, ["shingle", "_d"])
            .where(_can_be_first("_x", "_y", "_m", "_n", percent)).select("a", "b").distinct())


def _as_links(components: DataFrame) -> DataFrame:
    return components.select(F.col("node").alias("a"), F.col("component").alias("b"))


def _grouped(documents: DataFrame, id_col: str, text_col: str, width: int, percent: int) -> DataFrame:
    """Rows (_id, _row, n_shingles, component_id, _first): _first is the _row that stands for the component."""
    texts = documents.select(F.col(id_col).alias("_id"), row_key(id_col, text_col).alias("_row"), text_of(text_col).alias("_text"))
    kind = texts.schema["_id"].dataType.simpleString()
    found = persist_shared(texts.mapInArrow(
        _fingerprints(width), f"_id {kind}, _row binary, n_shingles bigint, node binary, shingle bigint, copies bigint"))
    members = found.where("node is not null").select("_id", "_row", "n_shingles", "node")

    counts = found.where("shingle is not null").groupBy("shingle").agg(F.sum("copies").alias("copies"))
    least = (found.agg(F.sum("copies")).first()[0] or 0) * FREQUENT_SHARE
    frequent = counts.where(F.col("copies") >= F.lit(least)).toArrow()
    values, copies = frequent.column("shingle").to_numpy().view(np.uint64), frequent.column("copies").to_numpy()
    order = np.argsort(values)
    frequent = documents.sparkSession.sparkContext.broadcast((values[order], copies[order]))

    recurring = documents.sparkSession.sparkContext.broadcast(_recurring_marks(texts.select("_text"), width, percent, frequent))
    shared = persist_shared(
        texts.select("_text").mapInArrow(_prefixes(width, percent, frequent, recurring), "shingle bigint, node binary, size bigint, matches bigint, ahead bigint, own bigint")
        .repartition("shingle").sortWithinPartitions("shingle", "own", "node")
        .mapInArrow(_shared, "shingle bigint, node binary, size bigint, matches bigint, ahead bigint, head binary, head_size bigint, head_ahead bigint, alone boolean"))
    texts = texts.select("_row", "_text")
    links = persist_shared(_linked(persist_shared(_first_pairs(shared, percent)), shared, texts, members, width, percent))
    components = persist_shared(connected_components(links))
    rest = persist_shared(_pairs_across(shared, components, percent))
    if not rest.isEmpty():
        across = _linked(rest, shared, texts, members, width, percent)
        components = connected_components(_as_links(components).union(across))

    nodes = (members.where("n_shingles > 0").groupBy("node").agg(F.min("_id").alias("_least"), F.min(F.struct(F.col("_id").isNull(), "_id", "_row")).alias("_head"))
             .join(components, "node", "left").withColumn("component", F.coalesce("component", "node")))
    leaders = nodes.groupBy("component").agg(F.min("_least").alias("component_id"), F.min("_head").alias("_head"))
    named = nodes.select("node", "component").join(leaders, "component").select("node", "component_id", F.col("_head._row").alias("_first"))
    return (members.join(named, "node", "left")
            .select("_id", "_row", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("_id")).alias("component_id"),
                    F.coalesce("_first", "_row").alias("_first")))


def group_near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """One row for each document: its id, `n_shingles` and `component_id`, the smallest id reachable by links.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case.  A document of fewer than `width` words has its whole sequence as
    its only shingle.  NULL, empty and blank texts have none and link with
    nothing.  Repeated rows stay, each with the same result; NULL ids are
    passed over when the smallest id is taken.  Other columns are ignored.
    """
    rows = _grouped(documents, id_col, text_col, width, percent)
    return rows.select(F.col("_id").alias(id_col), "n_shingles", "component_id")


def drop_near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """`documents` with one document of each group of near duplicates: the one with the smallest id.

    Rows that repeat both id and text count as one document.  Documents
    without words all stay.
    """
    rows = persist_shared(_grouped(documents, id_col, text_col, width, percent).groupBy("_row").agg(
        F.first(F.col("_row") != F.col("_first")).alias("_copy"), F.count(F.lit(1)).alias("_times")).where("_copy or _times > 1"))
    keyed = documents.withColumn("_kept_row", row_key(id_col, text_col))
    # Only repeated rows are moved to find one of each; all others stay where they are read.
    once = keyed.join(broadcast_if_short(rows.select(F.col("_row").alias("_kept_row"))), "_kept_row", "left_anti")
    repeated = keyed.join(broadcast_if_short(rows.where("not _copy").select(F.col("_row").alias("_kept_row"))), "_kept_row", "left_semi").dropDuplicates(["_kept_row"])
    return once.union(repeated).select(*(F.col(f"`{c}`") for c in documents.columns))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the `documents` table."""
    return group_near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
