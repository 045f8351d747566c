"""Near-duplicate groups of documents by a chosen-path similarity join.

Two texts are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.75. Every text gets 128 minwise tokens. In each of
several independent trees, texts that share a chosen token meet in one node. A
node that holds more than ``LEAF`` texts branches again by further tokens,
chosen by the node so that similar texts keep meeting; a small node is compared
exhaustively on its sketches. A large node whose texts are nearly all alike would
never part, so it is cut into blocks, whose links join most of it to one group.
The texts outside that group, and those at its edge, then branch on among
themselves until their nodes are small. What the sketches propose is confirmed on
the full shingle sets.

A text can resemble a large group without being linked to most of it, and still
match a few of its texts. After all trees, every text that is left beside such a
group is therefore compared with the whole group, in blocks.

A pair at the threshold meets in one tree with probability 0.75, or about 0.6
after a second branching, so ``TREES`` = 12 trees miss fewer than one in 10,000.

Copies with equal sets are joined first, at no cost in pairs. In a node of many
similar texts only the links of its maximum spanning forest are confirmed; a
second pass then compares what is left between different groups on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.llm.components import components
from paystream.llm.shingles import mixed, shingle_sets
from paystream.llm.tables import prepared, stored, texts

#: A link needs LINK_PERCENT * union <= 100 * intersection.
LINK_PERCENT = 75
TREES, TOKENS, LEAF = 12, 128, 2048
#: Mean similarity from which a node's texts are too alike to part: that of a link.
ALIKE = 0.75
#: Share of equal minwise tokens from which a pair is confirmed: 4.5 standard deviations under the threshold.
PROPOSED = 0.75 - 4.5 * (0.75 * 0.25 / TOKENS) ** 0.5
#: Texts of such a node that every one of its blocks holds.
SHARED = 16
#: Mean similarity to a node below which a text has no link to the texts at its heart. Distances obey
#: the triangle inequality, so it is at least 0.5; 64 bits tell it to within 0.3.
REACH = 0.2
#: Shingles that one comparison of full sets holds, about 64 MB; nodes with more are compared slice by slice.
HELD = 1 << 23
#: Most document ids that are sent to every executor, 16 bytes each there.
SENT_IDS = 4_000_000

_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(0, 1 << 31, TOKENS, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, TOKENS, dtype=np.uint32)[:, None]


def _minwise(shingles: np.ndarray) -> np.ndarray:
    top = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(TOKENS, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(top), 4096):
        np.minimum(out, ((top[None, i : i + 4096] ^ _SHIFTS) * _FACTORS).min(axis=1), out=out)
    return out


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sums, mixes, tokens, bits = [], [], [], [], []
        for s in shingle_sets(batch.column("text")):
            sizes.append(len(s))
            sums.append(int(s.sum().view(np.int64)))
            mixes.append(int(np.bitwise_xor.reduce(s * (s | np.uint64(1))).view(np.int64)) if len(s) else 0)
            least = _minwise(s)
            tokens.append(least.tobytes())
            bits.append(int(np.packbits((least[:64] & 1).astype(bool), bitorder="little").view(np.int64)[0]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()), pa.array(mixes, pa.int64()), pa.array(tokens, pa.binary()), pa.array(bits, pa.int64())],
            ["doc_id", "n_shingles", "sum", "mix", "tokens", "bits"])


def _token(place: str) -> str:
    return f"substring(tokens, 4 * ({place}) + 1, 4)"


def _sized(nodes: DataFrame) -> DataFrame:
    """The members of nodes that hold at least two texts, with the node's size."""
    sizes = nodes.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
    return nodes.join(sizes, "node")


def _compared(large: DataFrame) -> DataFrame:
    """Add ``alike``, the mean similarity of a node's texts, and ``near``, that of each text to them.

    One bit of each of 64 minwise tokens agrees for sure where the tokens do and
    half the time elsewhere, so the bits' means over a node tell both.
    """
    means = large.groupBy("node").agg(F.array(*[2 * F.avg(F.getbit("bits", F.lit(i))) - 1 for i in range(64)]).alias("means"))
    near = F.expr("aggregate(zip_with(means, sequence(0, 63), (m, i) -> m * (2 * getbit(bits, i) - 1)), 0D, (a, x) -> a + x) / 64")
    alike = F.expr("aggregate(means, 0D, (a, m) -> a + m * m) / 64")
    return large.join(means.select("node", "means", alike.alias("alike")), "node").withColumn("near", near).drop("means", "bits")


def _children(large: DataFrame, sets: DataFrame) -> DataFrame:
    """Branch nodes by a token that each chooses, and a third of them by a second: 1 / 0.75 on average."""
    chosen = F.expr("transform(filter(array(0, 1), k -> k = 0 OR pmod(xxhash64(node), 3) = 0),"
                    f" k -> xxhash64(node, k, {_token(f'pmod(xxhash64(k, node), {TOKENS})')}))")
    return _sized(large.select("node", "id").join(sets.select("id", "tokens"), "id").select("id", F.explode(chosen).alias("node")))


def _branched(level: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Branch nodes until each is small or its texts are too alike to part.

    Returns ``node, id`` of the small ones and ``node, id, size, near`` of the others, if any.
    """
    leaves, alike = level.where(F.col("size") <= LEAF).select("node", "id"), None
    while not (large := level.where(F.col("size") > LEAF)).isEmpty():
        large = stored(_compared(large.join(sets.select("id", "bits"), "id")), "large-nodes")
        whole = large.where(F.col("alike") >= ALIKE).select("node", "id", "size", "near")
        if not whole.isEmpty():
            alike = alike.union(whole) if alike else whole
        level = stored(_children(large.where(F.col("alike") < ALIKE), sets), "nodes")
        leaves = leaves.union(level.where(F.col("size") <= LEAF).select("node", "id"))
    return leaves, alike


def _beside_largest(alike: DataFrame, groups: DataFrame) -> DataFrame:
    """Add every text's ``group`` and ``largest``, the group that most texts of its node are in."""
    grouped = alike.join(groups, "id", "left").withColumn("group", F.coalesce("component", "id"))
    largest = grouped.groupBy("node", "group").agg(F.count("*").alias("members")).groupBy("node").agg(F.max_by("group", F.struct("members", "group")).alias("largest"))
    return grouped.join(largest, "node")


def _across(alike: DataFrame, groups: DataFrame) -> DataFrame:
    """``node, id``: small nodes in which each text beside a large group meets all of that group.

    Both sides are dealt into parts of half a node, and every part of one meets
    every part of the other. A group that is met in several trees counts once.
    """
    every = _beside_largest(alike, groups).select("id", F.col("largest").alias("family"), (F.col("group") == F.col("largest")).alias("inside"), "near")
    sides = stored(every.where(F.col("inside") | (F.col("near") >= REACH)).select("id", "family", "inside").distinct(), "sides")
    half = F.lit(max(1, LEAF // 2))
    parts = sides.groupBy("family").agg(F.ceil(F.count_if("inside") / half).alias("in"), F.ceil(F.count_if(~F.col("inside")) / half).alias("out")).where("out > 0")
    met = sides.join(parts, "family").withColumn("own", F.pmod(F.xxhash64("id"), F.when(F.col("inside"), F.col("in")).otherwise(F.col("out"))))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.when(F.col("inside"), F.col("out")).otherwise(F.col("in")) - 1)))
    return met.select(F.xxhash64("family", F.when(F.col("inside"), F.col("own")).otherwise(F.col("other")),
                                 F.when(F.col("inside"), F.col("other")).otherwise(F.col("own"))).alias("node"), "id")


def _outside(alike: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Nodes of the texts that may have links apart from their node's largest group.

    These are the texts outside that group, and those in it that are less like
    the node's texts than linked ones are. Where they are many, they branch at once.
    """
    rest = _beside_largest(alike, groups).where((F.col("group") != F.col("largest")) | (F.col("near") < ALIKE))
    rest = stored(_sized(rest.select("id", F.xxhash64("node", F.lit("outside")).alias("node"))), "nodes")
    return stored(rest.where(F.col("size") <= LEAF).select("node", "id", "size").union(
        _children(rest.where(F.col("size") > LEAF), sets).select("node", "id", "size")), "nodes")


def _leaves_and_links(sets: DataFrame, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """``node, id`` of all small nodes and blocks of all trees, the links of their spanning forests, and the large nodes that were cut."""
    roots = sets.select("id", F.explode(F.expr(f"transform(sequence(0, {TREES - 1}), t -> xxhash64(t, {_token('t')}))")).alias("node"))
    level, leaves, links, cut = stored(_sized(roots), "nodes"), None, None, None
    while True:
        small, alike = _branched(level, sets)
        new = stored(small.union(_blocks(alike)) if alike else small, "leaves")
        found = _first_links(new, sets, docs)
        leaves, links = (leaves.union(new), links.union(found)) if leaves else (new, found)
        if not alike:
            return leaves, links, cut
        cut = cut.union(alike) if cut else alike
        level = _outside(alike, components(links), sets)


def _blocks(large: DataFrame) -> DataFrame:
    """Cut large nodes into blocks that share some texts."""
    parts = F.ceil(F.col("size") / LEAF)
    own = F.pmod(F.xxhash64("node", "id"), parts)
    shared = F.pmod(F.xxhash64("id", "node"), F.greatest(F.lit(1), F.floor(F.col("size") / SHARED))) == 0
    return large.select("id", F.col("node").alias("up"), F.explode(F.when(shared, F.sequence(F.lit(0).cast("long"), parts - 1)).otherwise(F.array(own))).alias("part")
                        ).select(F.xxhash64("up", "part").alias("node"), "id")


def _forest(tokens: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links of the maximum spanning forest over the shares of equal tokens."""
    n = len(tokens)
    best, via, open_ = np.full(n, -1, np.int64), np.zeros(n, np.int64), np.ones(n, bool)
    at = 0
    for _ in range(n - 1):
        open_[at] = False
        same = (tokens == tokens[at]).sum(axis=1)
        closer = same > best
        best[closer], via[closer] = same[closer], at
        at = int(np.argmax(np.where(open_, best, -1)))
        if best[at] >= PROPOSED * TOKENS:
            yield int(via[at]), at


def _unsettled(tokens: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Which texts of a node may be linked to one of another group."""
    found = np.zeros(len(tokens), bool)
    if (group != group[0]).any():
        for i in range(len(tokens) - 1):
            near = np.flatnonzero(((tokens[i + 1 :] == tokens[i]).sum(axis=1) >= PROPOSED * TOKENS) & (group[i + 1 :] != group[i]))
            found[i + 1 + near] = True
            found[i] |= len(near) > 0
    return found


def _whole_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[tuple[int, int]]]]:
    """Tables that end with a node's last row, and the rows of each node."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        node = table["node"].to_numpy()
        whole = int(np.flatnonzero(node != node[-1])[-1]) + 1 if len(node) and (node != node[-1]).any() else 0
        rest = table.slice(whole).combine_chunks()
        if whole:
            yield table.slice(0, whole), _rows(node[:whole])
    if rest is not None and len(rest):
        yield rest, _rows(rest["node"].to_numpy())


def _rows(node: np.ndarray) -> list[tuple[int, int]]:
    cuts = [0, *(np.flatnonzero(node[1:] != node[:-1]) + 1).tolist(), len(node)]
    return list(zip(cuts, cuts[1:]))


def _tokens(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["tokens"].to_pylist()), np.uint32).reshape(len(table), TOKENS)


def _proposed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs ``a < b`` that the spanning forest of each node proposes."""
    for table, nodes in _whole_nodes(batches):
        ids, tokens, pairs = table["id"].to_pylist(), _tokens(table), []
        for a, b in nodes:
            pairs += [sorted((ids[a + i], ids[a + j])) for i, j in _forest(tokens[a:b])]
        yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])


def _slices(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Which texts to compare together, so that every pair meets and about ``HELD`` shingles are held at once."""
    part = (np.cumsum(sizes) - 1) * 2 // HELD
    if len(parts := np.unique(part)) <= 2:
        yield np.arange(len(sizes))
    else:
        yield from (np.flatnonzero((part == p) | (part == q)) for p, q in combinations(parts, 2))


def _open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of each node that may link different groups, named after their ids."""
    for table, nodes in _whole_nodes(batches):
        ids, group, sizes, tokens, out = *(table[c].to_numpy() for c in ("id", "group", "n_shingles")), _tokens(table), []
        for a, b in nodes:
            left = a + np.flatnonzero(_unsettled(tokens[a:b], group[a:b]))
            for some in (left[s] for s in _slices(sizes[left]) if len(s)):
                # the same texts met in several trees are compared once
                name = int(mixed(np.array([mixed(ids[some].astype(np.uint64)).sum()], np.uint64))[0].view(np.int64))
                out += [(name, int(ids[i]), int(group[i])) for i in some]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], pa.int64()) for k in range(3)], ["node", "id", "group"])


def _linked(node: list[tuple[int, int, np.ndarray]]) -> list[tuple[int, int]]:
    """Links between different groups of a node, by exact comparison; one for each text and group."""
    ids, group = np.array([r[0] for r in node]), np.array([r[1] for r in node])
    sizes = np.array([len(r[2]) for r in node])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    every, element = np.unique(np.concatenate([r[2] for r in node]), return_inverse=True)
    groups, number = np.unique(group, return_counts=True)
    own, out = np.zeros(len(every), np.int64), []
    for i in np.flatnonzero(group != groups[number.argmax()]):  # a link has an end outside the largest group
        part = element[starts[i] : starts[i] + sizes[i]]
        own[part] = 1
        both = np.add.reduceat(own[element], starts)
        own[part] = 0
        links = np.flatnonzero((group != group[i]) & (100 * both >= LINK_PERCENT * (sizes[i] + sizes - both)))
        out += [(int(ids[i]), int(ids[links[k]])) for k in np.unique(group[links], return_index=True)[1]]
    return out


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the groups that meet in each node; its rows come one after another."""
    at, node = None, []
    for batch in batches:
        found = []
        for name, i, group, s in zip(*(batch.column(c).to_pylist() for c in ("node", "id", "group")), shingle_sets(batch.column("text"))):
            if name != at:
                found += _linked(node) if node else []
                at, node = name, []
            node.append((i, group, s))
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in found], pa.int64()) for k in (0, 1)], ["a", "b"])
    found = _linked(node) if node else []
    yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in found], pa.int64()) for k in (0, 1)], ["a", "b"])


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets are similar; a text comes before its partners."""
    own, at = np.empty(0, np.uint64), None
    for batch in batches:
        first, second = [], []
        for a, b, s in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), shingle_sets(batch.column("text"))):
            if b is None:
                own, at = s, a
                continue
            assert a == at, "a pair came without its first text"
            both = len(np.intersect1d(own, s, assume_unique=True))
            if 100 * both >= LINK_PERCENT * (len(own) + len(s) - both):
                first.append(a)
                second.append(b)
        yield pa.RecordBatch.from_arrays([pa.array(first, pa.int64()), pa.array(second, pa.int64())], ["a", "b"])


def _with_texts(wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """Join the wanted ids with their texts.

    Most texts are wanted by no pair. As long as the wanted ids are few enough
    to send to every executor, the other texts leave before the shuffle.
    """
    docs, ids = docs.withColumnRenamed("doc_id", "id"), stored(wanted.select("id").distinct(), "wanted")
    if ids.count() <= SENT_IDS:
        docs = docs.join(F.broadcast(ids), "id", "left_semi")
    return wanted.join(docs.hint("merge"), "id")


def _first_links(leaves: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """``a, b``: confirmed links of the nodes' spanning forests."""
    members = leaves.join(sets.select("id", "tokens"), "id").select("node", "id", "tokens")
    pairs = stored(members.repartition("node").sortWithinPartitions("node", "id").mapInArrow(_proposed, "a long, b long").distinct(), "pairs")
    partners = pairs.groupBy("a").agg(F.count("*").alias("partners"))
    part = F.pmod(F.xxhash64("b"), F.ceil(F.col("partners") / LEAF))
    wanted = pairs.join(partners, "a").select("a", "b", part.alias("part"))
    wanted = wanted.select("a", "b", "part", F.col("b").alias("id")).union(
        wanted.select("a", F.lit(None).cast("long"), "part", F.col("a")).distinct())
    return stored(_with_texts(wanted, docs).select("a", "b", "part", "text").repartition("a", "part").sortWithinPartitions("a", "part", F.col("b").asc_nulls_first())
                  .mapInArrow(_confirmed, "a long, b long"), "links")


def _links_between(leaves: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """``a, b``: links between texts of different groups that meet in a node."""
    members = leaves.join(sets.select("id", "n_shingles", "tokens"), "id").select("node", "id", "group", "n_shingles", "tokens")
    left = stored(members.repartition("node").sortWithinPartitions("node", "id").mapInArrow(_open, "node long, id long, group long").distinct(), "unsettled")
    return stored(_with_texts(left, docs).select("node", "id", "group", "text").repartition("node").sortWithinPartitions("node", "id")
                  .mapInArrow(_settled, "a long, b long"), "links")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: its shingle count, its group and whether it stays.

    ``doc_id, n_shingles, component_id, kept``: component_id is the smallest
    doc_id that links reach from the document, itself included, and kept marks
    that one. Null or blank texts have no shingles and stay alone. Rows that
    repeat a doc_id are linked by their shared id. Rows without a doc_id are
    left out; an empty table gives an empty result.
    """
    prepared(docs.sparkSession)
    docs = texts(docs)
    sketched = stored(docs.mapInArrow(_sketches, "doc_id long, n_shingles long, sum long, mix long, tokens binary, bits long"), "sketches")
    some = sketched.where("n_shingles > 0")
    sets = stored(some.groupBy("n_shingles", "sum", "mix").agg(F.min("doc_id").alias("id"), F.first("tokens").alias("tokens"), F.first("bits").alias("bits")), "sets")
    leaves, links, cut = _leaves_and_links(sets, docs)
    groups = components(links)
    if cut:
        leaves = leaves.union(_across(cut, groups))
    grouped = leaves.join(groups, "id", "left").select("node", "id", F.coalesce("component", "id").alias("group"))
    several = grouped.groupBy("node").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high").select("node")
    more = _links_between(grouped.join(several, "node", "left_semi"), sets, docs)
    # a document joins the document that stands for its set
    same = some.join(sets.select("n_shingles", "sum", "mix", "id"), ["n_shingles", "sum", "mix"]).select(F.col("doc_id").alias("a"), F.col("id").alias("b")).where("a <> b")
    found = components(links.union(more).union(same)).withColumnRenamed("id", "doc_id")
    return (sketched.select("doc_id", "n_shingles").join(found, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("component_id") == F.col("doc_id")))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates, with its columns: that with the smallest doc_id.

    Rows are compared by their texts alone. Different texts that share a doc_id
    stay apart, and rows without a doc_id take part like any other. Rows with
    null or blank texts stay, but only once for each doc_id.
    """
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("_kept"))
        # the kept ids grow with the documents, so they are never sent to every executor
        return docs.join(kept.hint("merge"), docs["doc_id"] == kept["_kept"], "left_semi")
    # doc_id doesn't tell these rows apart: each gets a number, written once so that it can't change
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "numbered")
    found = near_duplicates(rows.select(F.col("row").alias("doc_id"), F.col("document.text").alias("text"))).withColumnRenamed("doc_id", "row")
    own = rows.select("row", F.col("document.doc_id").alias("own")).join(found.hint("merge"), "row")
    blank = F.col("n_shingles") == 0
    first = own.groupBy(F.when(~blank, F.col("component_id")), F.when(blank, F.col("own")), F.when(blank & F.col("own").isNull(), F.col("row"))).agg(
        F.min(F.struct(F.col("own").isNull(), "own", "row"))["row"].alias("row"))
    return rows.join(first.select("row").hint("merge"), "row", "left_semi").select("document.*")
