"""Near-duplicate texts: an exact self-join on the Jaccard similarity of word n-grams.

Texts with equal sets of n-grams are one node. In every set, n-grams are ordered from rare to
frequent. Two sets that are similar enough share an n-gram within their first few (the prefix),
so only prefixes are joined. Pairs then pass by length, by how many n-grams their prefixes share and
how many could follow (the positional filter), and by how their n-grams spread over the hash range
(the suffix filter): every cell that holds an odd number of n-grams in one set and an even number in the
other stands for an n-gram that the sets don't share. The remaining ones are verified once, on the whole
sets. To keep large groups of copies from making all pairs, each set is first verified against a few
partners; the full join looks only at pairs not yet connected. There the suffix filter is part of the join,
so that the many versions of a text that differ a little too much make few rows.

n-grams and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapidary.llm.batches import column_slices
from lapidary.llm.components import components
from lapidary.llm.joins import compact, few_numbers, if_small, release_finished, stored
from lapidary.session import ensure_checkpoint_dir

#: Words that a worker remembers.
CACHED_WORDS = 100_000
#: The frequency table that orders n-grams has one cell for so many characters, within these bounds; it is summed in blocks.
CHARS_A_CELL, LEAST_CELLS, MOST_CELLS, BLOCK_CELLS = 32, 1 << 16, 1 << 24, 1 << 16
#: 64-bit numbers that tell, for 64 cells each, whether a set has an odd number of n-grams there.
PARITIES = [f"odd_{i}" for i in range(16)]
#: Partners that a set is compared with in a round, and rounds at most, before all pairs not yet connected are.
PARTNERS, ROUNDS = 64, 3
#: Links or groups that are broadcast at most; several such tables are in the driver's memory at a time.
BROADCAST_LINKS = 200_000


class WordHashes(dict):
    """64-bit hash of each word."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


WORDS = WordHashes()


def gram_hashes(text: bytes | None, n: int) -> np.ndarray:
    """Sorted hashes of the distinct word n-grams; a text of fewer words has its whole sequence as one."""
    words = (text or b"").lower().split()  # of bytes: lowers A-Z, splits at ASCII white space
    if not words:
        return np.zeros(0, dtype=np.uint64)
    width, count = min(n, len(words)), len(words)
    hashes = np.fromiter(map(WORDS.__getitem__, words), np.uint64, count)
    mixed = np.full(count - width + 1, width, dtype=np.uint64)
    for k in range(width):
        mixed = (mixed ^ hashes[k : count - width + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    mixed.sort()
    return mixed[np.concatenate([[True], mixed[1:] != mixed[:-1]])]


def _each(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Slices of batches with the n-gram sets of their texts."""
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for start, end in column_slices(texts):
            if len(WORDS) > CACHED_WORDS:
                WORDS.clear()
            yield batch.slice(start, end - start), [gram_hashes(text, n) for text in texts.slice(start, end - start).to_pylist()]
    WORDS.clear()  # the worker may serve other jobs next


def frequencies(docs: DataFrame, n: int) -> np.ndarray:
    """Occurrences of n-grams by hash cell, on a logarithmic scale of one byte.

    The table only sets the order of n-grams. It grows with the texts up to 16 MB, so that n-grams of passages that
    many texts share stand out from rare ones that fall into the same cell.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    cells = min(MOST_CELLS, max(LEAST_CELLS, 1 << (chars // CHARS_A_CELL).bit_length()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(cells, dtype=np.uint8)  # up to 255 in a task
        for _, sets in _each(batches, n):
            for grams in sets:
                at = (grams % np.uint64(cells)).astype(np.int64)
                counts[at] += counts[at] < 255
        blocks = counts.reshape(-1, BLOCK_CELLS)
        kept = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(kept.astype(np.int32)), pa.array([pa.compress(blocks[k].tobytes(), "zstd", asbytes=True) for k in kept], pa.binary())], names=["block", "counts"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}  # of this task's blocks; there are 256 at most in all
        for batch in batches:
            for block, counts in zip(*(column.to_pylist() for column in batch.columns)):
                totals[block] = totals.get(block, 0) + np.frombuffer(pa.decompress(counts, BLOCK_CELLS, "zstd"), np.uint8).astype(np.int64)
        scaled = [np.round(4 * np.log2(1 + total)).astype(np.uint8).tobytes() for total in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int32()), pa.array(scaled, pa.binary())], names=["block", "counts"])

    kinds = "block int, counts binary"
    table = np.zeros((cells // BLOCK_CELLS, BLOCK_CELLS), np.uint8)
    for block, scaled in docs.mapInArrow(count, kinds).repartition("block").mapInArrow(add_up, kinds).collect():
        table[block] = np.frombuffer(scaled, np.uint8)
    return table.ravel()


def _sets(docs: DataFrame, n: int, percent: int, order: np.ndarray) -> DataFrame:
    """Per text: id, key, ``node`` (hash of its set, null if empty), ``size``, its prefix from rare to frequent, its parities."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _each(batches, n):
            prefixes = []
            for grams in sets:
                length = len(grams) - -(-percent * len(grams) // 100) + 1 if len(grams) else 0
                ranked = np.lexsort((grams, order[(grams % np.uint64(len(order))).astype(np.int64)]))[:length]
                prefixes.append(grams[ranked].view(np.int64))
            ends = np.cumsum([0, *map(len, prefixes)]).astype(np.int32)
            values = np.concatenate([np.zeros(0, np.int64), *prefixes])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    batch.column("key"),
                    pa.array([node_of(grams) for grams in sets], pa.int64()),
                    pa.array([len(grams) for grams in sets], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(values)),
                    *(pa.array(column) for column in parities(sets).T),
                ],
                names=["id", "key", "node", "size", "prefix", *PARITIES],
            )

    kinds = "id long, key long, node long, size long, prefix array<long>"
    return docs.mapInArrow(run, ", ".join([kinds, *(f"{c} long" for c in PARITIES)]))


def parities(sets: list[np.ndarray]) -> np.ndarray:
    """One row per set, one 64-bit number per column of ``PARITIES``."""
    cells = 64 * len(PARITIES)
    odd = [np.bincount((grams % cells).astype(np.int64), minlength=cells) & 1 for grams in sets]
    return np.packbits(np.array(odd, np.uint8).reshape(-1, cells), axis=1).view(np.int64)


def node_of(grams: np.ndarray) -> int | None:
    return int(np.uint64(xxhash.xxh3_64_intdigest(grams.tobytes())).astype(np.int64)) if len(grams) else None


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows (gram, node, place) sorted by gram and node, those whose n-gram lies in two sets or more.

    Each comes with the first node and place of its n-gram. Only that first row is remembered from one
    batch to the next, however many sets share an n-gram.
    """
    names = ["gram", "node", "place", "first_node", "first_place"]
    first, alone, last = None, True, None  # first row of the current n-gram, whether it stands alone so far, last row read
    for batch in batches:
        rows = np.stack([c.to_numpy() for c in batch.columns])
        if not rows.shape[1]:
            continue
        before = np.concatenate([rows[:, :1] if last is None else last, rows[:, :-1]], axis=1)
        new = (rows[:2] != before[:2]).any(axis=0)  # copies of a text repeat its rows
        new[0] |= last is None
        last, rows = rows[:, -1:], rows[:, new]
        if not rows.shape[1]:
            continue
        if first is not None:
            rows = np.concatenate([first, rows], axis=1)
        starts = np.flatnonzero(np.concatenate([[True], rows[0, 1:] != rows[0, :-1]]))
        lengths = np.diff(np.append(starts, rows.shape[1]))
        shared = np.repeat(lengths > 1, lengths)
        if first is not None and not alone:
            shared[0] = False  # it has been returned before
        of = rows[1:, np.repeat(starts, lengths)]
        yield pa.RecordBatch.from_arrays([pa.array(c[shared]) for c in (*rows, *of)], names=names)
        alone = lengths[-1] == 1 and (first is None or alone or len(starts) > 1)
        first = rows[:, starts[-1] : starts[-1] + 1]


def _among(values: np.ndarray, listed: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted list."""
    if not len(listed):
        return np.zeros(len(values), bool)
    return listed[np.minimum(np.searchsorted(listed, values), len(listed) - 1)] == values


def _few_differ(percent: int, sizes: F.Column, one: str, other: str) -> F.Column:
    """Whether sets of so many n-grams together can be similar enough by their parities, in columns with these prefixes."""
    differ = sum(F.bit_count(F.col(f"{one}{c}").bitwiseXOR(F.col(f"{other}{c}"))) for c in PARITIES)
    return differ * (100 + percent) <= sizes * (100 - percent)


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, n: int, percent: int, rows: int) -> DataFrame:
    """Those distinct pairs ``a, b`` whose whole sets are similar enough; ``rows`` is about the number of nodes."""
    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in ("row", "size", *PARITIES))), side)
    near = _few_differ(percent, F.col("a_size") + F.col("b_size"), "a_", "b_")
    left = compact(pairs.where(near).select("a", "b", "a_row", "b_row"), rows)

    def sets_of(side: str) -> DataFrame:
        """Whole sets of the nodes on one side, from one text each; only these texts are cut into n-grams again."""
        wanted = left.select(F.col(f"{side}_row").alias("row"))
        texts, listed = docs.select(F.xxhash64("id", "key").alias("row"), "text"), few_numbers(wanted)
        if listed is None:
            texts = texts.join(wanted, "row", "left_semi")

        def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if listed is not None:
                batches = (batch.filter(pa.array(_among(batch.column("row").to_numpy(), listed))) for batch in batches)
            for _, sets in _each(batches, n):
                yield pa.RecordBatch.from_arrays([pa.array([node_of(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], names=["node", "grams"])

        return texts.mapInArrow(whole, "node long, grams binary")

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for a, b in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                at = np.minimum(np.searchsorted(x, y), len(x) - 1)
                common = int((x[at] == y).sum())
                found.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(found, pa.bool_()))

    right = sets_of("b").withColumnsRenamed({"node": "b", "grams": "grams_b"}).join(if_small(left.select("a", "b"), BROADCAST_LINKS), "b")
    both = right.join(sets_of("a").withColumnsRenamed({"node": "a", "grams": "grams_a"}), "a")
    return both.select("a", "b", "grams_a", "grams_b").mapInArrow(similar, "a long, b long")


def _size(place: str) -> F.Column:
    return F.shiftright(place, 32)


def _alike_in_length(percent: int, other: str) -> F.Column:
    return 100 * F.least(_size("place"), _size(other)) >= percent * F.greatest(_size("place"), _size(other))


def _unconnected(rows: DataFrame, groups: DataFrame, nodes: int) -> DataFrame:
    """Rows of n-grams that lie in two components or more, with ``component`` and its number of ``members``."""
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    known = compact(groups.join(sizes, "component").select("node", "component", "members"), nodes)
    rows = rows.join(if_small(known, BROADCAST_LINKS), "node", "left").withColumns({"component": F.coalesce("component", "node"), "members": F.coalesce("members", F.lit(1))})
    mixed = rows.groupBy("gram").agg(F.min("component").alias("_low"), F.max("component").alias("_high")).where("_low <> _high").select("gram")
    return stored(rows.join(mixed, "gram"))


def _with_main(rows: DataFrame) -> DataFrame:
    """Rows with ``main``: the component that most of the sets with their n-gram belong to."""
    counts = rows.groupBy("gram", "component").count()
    return rows.join(counts.groupBy("gram").agg(F.max(F.struct("count", "component"))["component"].alias("main")), "gram")


def _may_link(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of sets in different components that share an n-gram and can be similar enough.

    Sets of an n-gram's main component aren't held against each other. The other components there are no larger, so at most
    half of the pairs looked at lie within one component.
    """
    other = rows.select("gram", *(F.col(c).alias(f"other_{c}") for c in ("node", "place", "component", *PARITIES)))
    apart = (F.col("other_component") == F.col("main")) | (F.col("component") < F.col("other_component"))
    # Similar sets share at least ``least`` n-grams. Past a position where fewer than ``least - spare`` can follow, the n-grams
    # before it make up the difference only if they are more than ``spare``. Few enough follow at the ends of both prefixes.
    x, y = _size("place"), _size("other_place")
    least = (x + y) * percent / (100 + percent)
    spare = F.floor(F.greatest(F.lit(0.0), least - F.greatest(x, y) * percent / 100 - 1) / 4)
    follow = F.least(x - F.col("place").bitwiseAND(0xFFFFFFFF), y - F.col("other_place").bitwiseAND(0xFFFFFFFF))
    near = _alike_in_length(percent, "other_place") & (follow >= least - spare - 1e-6) & _few_differ(percent, x + y, "", "other_")
    pairs = rows.where("component <> main").join(other, "gram").where(apart & near)
    pairs = pairs.select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b"), spare.alias("spare"))
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.max("spare").alias("spare")).where("n > spare").select("a", "b")


def _grouped(df: DataFrame, id_col: str, text: str, n: int, percent: int) -> DataFrame:
    """``id``, ``key`` (hash of the text), ``size`` and ``component`` (a node; null without words) of every row."""
    ensure_checkpoint_dir(df.sparkSession)
    docs = df.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("key"), F.col(text).alias("text"))
    sets = stored(_sets(docs, n, percent, frequencies(docs, n)))
    count = sets.count()
    of_set = [F.first(c).alias(c) for c in ("size", *PARITIES)]
    nodes = compact(sets.where("node is not null").groupBy("node").agg(F.min(F.xxhash64("id", "key")).alias("row"), *of_set), count)
    # a place is the size of the set and the n-gram's position in it
    grams = sets.select("node", "size", F.posexplode("prefix").alias("at", "gram")).select("gram", "node", (F.shiftleft("size", 32) + F.col("at")).alias("place"))
    kinds = "gram long, node long, place long, first_node long, first_place long"
    shared = grams.repartition("gram").sortWithinPartitions("gram", "node").mapInArrow(_runs, kinds)
    shared = stored(shared)
    release_finished(df.sparkSession)

    # a few partners per set: of the first nodes of its n-grams, those that it meets most often
    met = shared.where("node <> first_node").where(_alike_in_length(percent, "first_place")).groupBy("node", "first_node").agg(
        F.count(F.lit(1)).alias("n"), F.max(_size("place")).alias("size")
    )
    met = met.where(F.col("n") * 100 >= F.col("size")).groupBy(F.col("node").alias("b"), F.pmod("first_node", F.lit(PARTNERS)))
    first = met.agg(F.max(F.struct("n", "first_node")).alias("_best")).select(F.col("_best.first_node").alias("a"), "b")  # "a" is the smaller one
    first = compact(first, count)
    links = _verified(first, nodes, docs, n, percent, count).checkpoint()
    groups = components(links, most=BROADCAST_LINKS)
    release_finished(df.sparkSession)

    # sets outside the largest group that they meet are compared with a few of its members, chosen by hash
    rows, tested = _unconnected(shared.select("gram", "node", "place"), groups, count), first
    for _ in range(ROUNDS):
        member = F.max(F.struct("members", "component", F.xxhash64("node", "gram").alias("_order"), "node", "place"))
        largest = rows.groupBy("gram").agg(member.alias("_of")).select("gram", *(F.col(f"_of.{c}").alias(f"other_{c}") for c in ("component", "node", "place")))
        met = rows.join(largest, "gram").where("component <> other_component").where(_alike_in_length(percent, "other_place"))
        met = met.groupBy("node", "other_node").count().groupBy("node", F.pmod("other_node", F.lit(PARTNERS))).agg(F.max(F.struct("count", "other_node")).alias("_best"))
        pairs = met.select(F.least("node", "_best.other_node").alias("a"), F.greatest("node", "_best.other_node").alias("b")).distinct()
        pairs = compact(pairs.join(tested, ["a", "b"], "left_anti"), count)
        links = _verified(pairs, nodes, docs, n, percent, count).checkpoint()
        found = links.count()
        tested = tested.union(pairs)
        if not found:
            break
        groups = components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links), most=BROADCAST_LINKS)
        rows = _unconnected(rows.select("gram", "node", "place"), groups, count)
        release_finished(df.sparkSession)

    # then every pair that shares an n-gram, but isn't connected yet
    rows = stored(_with_main(rows.select("gram", "node", "place", "component")).join(nodes.select("node", *PARITIES), "node"))
    release_finished(df.sparkSession)
    pairs = _may_link(rows, percent).join(tested, ["a", "b"], "left_anti")
    more = _verified(pairs, nodes, docs, n, percent, count).checkpoint()
    release_finished(df.sparkSession)
    groups = components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more), most=BROADCAST_LINKS)

    return sets.select("id", "key", "node", "size").join(groups, "node", "left").select("id", "key", "size", F.coalesce("component", "node").alias("component"))


def similar_groups(df: DataFrame, id_col: str = "doc_id", text: str = "text", n: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    Two texts link when their sets of word n-grams (A-Z lower-cased, words set apart by ASCII white
    space) have at least ``percent`` of their union in common. ``component_id`` is the smallest id
    reachable by links, the row's own included. A null text or one without words has an empty set and
    links with nothing; its component is its own id. Null ids take part, but name no component.
    """
    rows = _grouped(df, id_col, text, n, percent)
    smallest = rows.where("component is not null").groupBy("component").agg(F.min("id").alias("_smallest"))
    return rows.join(smallest, "component", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("_smallest", "id").alias("component_id")
    )


def one_of_each(df: DataFrame, id_col: str = "doc_id", text: str = "text", n: int = 5, percent: int = 75) -> DataFrame:
    """The rows of ``df`` but for near-duplicates: of each group, the document with the smallest id stays.

    Rows are told apart by id and text, so different texts under one id are judged by themselves; of rows that
    repeat both, one stays. Null ids come last. Rows without words are in no group and all stay.
    """
    row = F.xxhash64("id", "key")
    rows = _grouped(df, id_col, text, n, percent).where("component is not null").groupBy("component", "id", "key").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    first = rows.groupBy("component").agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "key")).alias("_first"))
    stays = F.col("id").eqNullSafe(F.col("_first.id")) & (F.col("key") == F.col("_first.key"))
    judged = rows.join(first, "component").select(row.alias("_row"), stays.alias("stays"), "n").where("not stays or n > 1").checkpoint()
    marked = df.select(F.struct(*df.columns).alias("_all"), F.xxhash64(F.col(id_col).cast("long"), F.xxhash64(text)).alias("_row"))
    once = marked.join(if_small(judged.select("_row")), "_row", "left_anti")
    repeated = marked.join(if_small(judged.where("stays").select("_row")), "_row", "left_semi").dropDuplicates(["_row"])
    return once.unionByName(repeated).select("_all.*")


def near_duplicates(spark, tables_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by three quarters or more."""
    return similar_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
