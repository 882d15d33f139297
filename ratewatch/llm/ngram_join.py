"""Near-duplicate documents by a Jaccard join over word shingles.

Two texts link when their sets of five-word shingles have a Jaccard similarity
of at least 0.75. The join is a T-occurrence search: a partner of a document
must hold at least T of its shingles, so it stands in many of the documents'
inverted lists.

1. Documents with equal sets form one class; only classes are compared.
2. Shingles have one global order, rare ones first. A similar pair shares a
   shingle among the first quarter of both sets, so only those go into the
   shuffled index; lists of one class are dropped.
3. Classes that meet in a list share a block. Small bitmaps of their sets bound
   what two of them can have in common, so classes that only share a passage
   leave the block before any full set is sent there.
4. Within a block the short lists of a query are merged and counted, and the
   candidates left are probed in its long lists by binary search (DivideSkip).
5. Links become components.

The order of shingles only steers how much is compared, never the result: it
puts the most frequent ``ORDERED_SHINGLES`` shingles of the corpus last.

Defined results: a null, empty or blank text has no shingles and links with
nothing; repeated rows and copies are one class; extra columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewatch.llm.components import connected_components
from ratewatch.llm.tables import broadcast_if_small, map_arrow, read
from ratewatch.llm.words import mix, shingle_sets
from ratewatch.work import WorkTables

SHINGLE_WORDS = 5
# The similarity threshold, in hundredths.
SIMILARITY = 75
# Frequent shingles whose counts order the index: eight bytes each on every executor.
ORDERED_SHINGLES = 1 << 18
# Classes searched together in one task; larger groups are searched block against block.
BLOCK_CLASSES = 2000
# Shingles of all sets in one block, which bound its memory at eight bytes each.
BLOCK_SHINGLES = 2_000_000


def _class_keys(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 63-bit key per set of shingles; -1 for an empty set."""
    counts = np.diff(bounds)
    sums = np.zeros(len(shingles) + 1, dtype=np.uint64)
    np.cumsum(mix(shingles + np.uint64(1)), out=sums[1:])
    keys = mix(sums[bounds[1:]] - sums[bounds[:-1]] + mix(counts.astype(np.uint64))) >> np.uint64(1)
    return np.where(counts > 0, keys.astype(np.int64), -1)


def shingle_classes(docs: DataFrame) -> DataFrame:
    """Per document its shingle count and class key; the first row of a group also carries
    the shingles that several classes of the group share, with their counts."""

    def classes(batch: pa.RecordBatch) -> Iterator[dict]:
        ids, sizes, keys, sets = batch.column("doc_id"), [], [], {}
        for _, shingles, bounds in shingle_sets(batch.column("text"), SHINGLE_WORDS):
            own = _class_keys(shingles, bounds)
            sizes.append(np.diff(bounds))
            keys.append(own)
            for i, key in enumerate(own):
                if key not in sets:
                    sets[key] = shingles[bounds[i] : bounds[i + 1]]
        common, counts = np.unique(np.concatenate(list(sets.values()) or [np.zeros(0, np.uint64)]), return_counts=True)
        common, counts = common[counts > 2], counts[counts > 2]
        n = len(ids)
        yield {
            "doc_id": ids,
            "n_shingles": np.concatenate(sizes) if n else [],
            "class": np.concatenate(keys) if n else [],
            "common": [common.view(np.int64)] + [None] * (n - 1) if n else [],
            "counts": [counts] + [None] * (n - 1) if n else [],
        }

    return map_arrow(docs.select("doc_id", "text"), classes, "doc_id long, n_shingles long, class long, common array<long>, counts array<long>")


def frequent_shingles(classes: DataFrame) -> np.ndarray:
    """The most frequent shingles of the corpus, most frequent last; at most ORDERED_SHINGLES."""
    pairs = classes.where("common is not null").select(F.explode(F.arrays_zip("common", "counts")).alias("x"))
    top = pairs.groupBy("x.common").agg(F.sum("x.counts").alias("n")).orderBy(F.desc("n"), "common").limit(ORDERED_SHINGLES)
    rows = top.toArrow()
    return rows.column("common").to_numpy()[::-1].copy().view(np.uint64)


def rare_postings(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """The index entries (shingle, class, n) of each set's rarest quarter."""
    order = np.argsort(frequent)
    known = docs.sparkSession.sparkContext.broadcast((frequent[order], order + 1))

    def postings(batch: pa.RecordBatch) -> Iterator[dict]:
        hashes, ranks = known.value
        # One bit per hash prefix tells at once that a shingle is not a frequent one.
        seen = np.zeros(1 << 22, dtype=bool)
        seen[hashes >> np.uint64(42)] = True
        done: set[int] = set()
        for _, shingles, bounds in shingle_sets(batch.column("text"), SHINGLE_WORDS):
            keys, counts = _class_keys(shingles, bounds), np.diff(bounds)
            rank = np.zeros(len(shingles), dtype=np.int64)
            maybe = np.flatnonzero(seen[shingles >> np.uint64(42)])
            if len(maybe):
                at = np.minimum(np.searchsorted(hashes, shingles[maybe]), len(hashes) - 1)
                rank[maybe] = np.where(hashes[at] == shingles[maybe], ranks[at], 0)
            chosen, fresh = [], []
            for i, n in enumerate(counts.tolist()):
                if n and keys[i] not in done:
                    done.add(keys[i])
                    a, need = bounds[i], n - -(-SIMILARITY * n // 100) + 1
                    own = rank[a : a + n]
                    # Shingles are sorted by hash, so a stable sort by rank gives the global order.
                    chosen.append(a + (np.argsort(own, kind="stable")[:need] if own.any() else np.arange(need)))
                    fresh.append(i)
            if fresh:
                lengths = [len(c) for c in chosen]
                yield {
                    "shingle": shingles[np.concatenate(chosen)].view(np.int64),
                    "class": np.repeat(keys[fresh], lengths),
                    "n": np.repeat(counts[fresh], lengths),
                }

    return map_arrow(docs.select("text"), postings, "shingle long, class long, n int")


def _links(classes: np.ndarray, sets: list[np.ndarray], queries: np.ndarray) -> list[tuple[int, int]]:
    """T-occurrence search of the query sets among all sets of a block.

    Returns links (query class, partner class) that join the same classes as
    all links of the queries do: partners already joined are not reported twice.
    """
    sizes = np.array([len(s) for s in sets])
    shingles = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(shingles, kind="stable")
    shingles, owners = shingles[order], owners[order]
    starts = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
    lengths = np.diff(np.concatenate([starts, [len(shingles)]]))
    lists = shingles[starts]
    # List number and member in one sorted key, for binary probes of any list.
    entries = np.repeat(np.arange(len(lists)), lengths) * len(sets) + owners
    found = []
    for q in queries:
        n = sizes[q]
        own = np.searchsorted(lists, sets[q])
        own = own[np.argsort(lengths[own], kind="stable")]
        least = -(-SIMILARITY * n // 100)  # T for the smallest partner that can link
        n_long = min(least - 1, int(least / (0.01 * math.log(lengths[own[-1]] + 1) + 1)))
        short, long = own[: n - n_long], own[n - n_long :]
        # Merge the short lists and count each member's occurrences.
        spans = np.repeat(starts[short] - np.concatenate([[0], np.cumsum(lengths[short])[:-1]]), lengths[short]) + np.arange(lengths[short].sum())
        members, counts = np.unique(owners[spans], return_counts=True)
        fits = (counts >= least - n_long) & (members != q) & (100 * np.minimum(sizes[members], n) >= SIMILARITY * np.maximum(sizes[members], n))
        members, counts = members[fits], counts[fits]
        if not len(members):
            continue
        # Probe the long lists, longest last, dropping members that can no longer reach their overlap.
        needed = -(-SIMILARITY * (sizes[members] + n) // (100 + SIMILARITY))
        for a in range(0, n_long, 64):
            part = long[a : a + 64]
            keys = (part[:, None] * len(sets) + members[None, :]).ravel()
            at = np.minimum(np.searchsorted(entries, keys), len(entries) - 1)
            counts = counts + (entries[at] == keys).reshape(len(part), -1).sum(axis=0)
            alive = counts + (n_long - a - len(part)) >= needed
            members, counts, needed = members[alive], counts[alive], needed[alive]
            if not len(members):
                break
        found += [(int(classes[q]), int(classes[m])) for m in members[counts >= needed]]
    return found


def _spanning(links: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Fewest links that join the same classes."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    kept = []
    for a, b in links:
        x, y = find(a), find(b)
        if x != y:
            root[max(x, y)] = min(x, y)
            kept.append((a, b))
    return kept


def bitmap(shingles: np.ndarray) -> bytes:
    """A bit for each shingle by its last binary digits: two to four bits a shingle, at least 64."""
    width = max(64, 1 << (2 * len(shingles) - 1).bit_length())
    bits = np.zeros(width, dtype=bool)
    bits[shingles & np.uint64(width - 1)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def may_link(sizes: np.ndarray, bitmaps: list[np.ndarray], queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which sets of a block can link with a query, and which queries with any set, by their bitmaps.

    Each bit of one set that the other lacks stands for a shingle that they do not share.
    """
    widths = np.array([len(b) for b in bitmaps])
    asked, given = np.zeros(len(sizes), dtype=bool), np.zeros(len(sizes), dtype=bool)
    members = {w: np.flatnonzero(widths == w) for w in np.unique(widths).tolist()}
    tables = {w: np.stack([bitmaps[i] for i in at]) for w, at in members.items()}

    def halved(bits: np.ndarray) -> np.ndarray:
        half = bits.shape[-1] // 2
        return bits[..., :half] | bits[..., half:]

    for w in members:
        # Sets that can link differ in size by a third at most, so in width by one step at most.
        for other in (v for v in (w // 2, w, 2 * w) if v in members):
            at = members[other]
            table = halved(tables[other]) if other > w else tables[other]
            for q in members[w][queries[members[w]]]:
                fits = np.flatnonzero((100 * np.minimum(sizes[at], sizes[q]) >= SIMILARITY * np.maximum(sizes[at], sizes[q])) & (at != q))
                if not len(fits):
                    continue
                own = halved(bitmaps[q]) if other < w else bitmaps[q]
                needed = -(-SIMILARITY * (sizes[at[fits]] + sizes[q]) // (100 + SIMILARITY))
                found = at[fits[sizes[q] - np.bitwise_count(own & ~table[fits]).sum(axis=1, dtype=np.int64) >= needed]]
                asked[q] |= len(found) > 0
                given[found] = True
    return asked, given


def screen_blocks(members: DataFrame) -> DataFrame:
    """The rows (block, class, is_query) that may take part in a link; ``members`` also has n and bits."""

    def screen(batches):
        def flush(block, rows):
            queries = np.array([r[1] for r in rows], dtype=bool)
            if len(rows) < 2 or not queries.any():
                return []
            asked, given = may_link(np.array([r[2] for r in rows]), [r[3] for r in rows], queries)
            return [(block, rows[i][0], bool(asked[i])) for i in np.flatnonzero(asked | given)]

        block, rows, kept = None, [], []
        for batch in batches:
            bits = batch.column(4)
            for i, (b, *row) in enumerate(zip(*(batch.column(k).to_pylist() for k in range(4)))):
                if b != block:
                    kept += flush(block, rows)
                    block, rows = b, []
                rows.append((*row, np.frombuffer(bits[i].as_py(), dtype=np.uint64)))
            yield _batch(kept)
            kept = []
        yield _batch(kept + flush(block, rows))

    def _batch(rows):
        types = (pa.int64(), pa.int64(), pa.bool_())
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], ["block", "class", "is_query"])

    rows = members.select("block", "class", "is_query", "n", "bits")
    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(screen, "block long, class long, is_query boolean")


def search_blocks(members: DataFrame) -> DataFrame:
    """Links (a, b) found in each block; ``members`` has (block, class, is_query, shingles)."""

    def search(batches):
        def flush(rows):
            if sum(r[1] for r in rows) and len(rows) > 1:
                return _spanning(_links(np.array([r[0] for r in rows]), [r[2] for r in rows], np.flatnonzero([r[1] for r in rows])))
            return []

        block, rows, links = None, [], []
        for batch in batches:
            sets = batch.column(3)
            for i, (b, c, q) in enumerate(zip(*(batch.column(k).to_pylist() for k in range(3)))):
                if b != block:
                    links += flush(rows)
                    block, rows = b, []
                rows.append((c, q, np.frombuffer(sets[i].as_py(), dtype=np.uint64)))
            if len(links) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])
                links = []
        links += flush(rows)
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    rows = members.select("block", "class", "is_query", "shingles")
    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(search, "a long, b long")


def _blocks(lists: DataFrame, work: WorkTables) -> DataFrame:
    """(block, class, is_query): every class beside all classes it meets in a list.

    A class belongs to the block of the smallest class in its lists. A block of
    more than BLOCK_CLASSES classes or BLOCK_SHINGLES shingles is cut into parts,
    and each part of its queries meets each part of its members in a block of its own.
    """
    heads = lists.groupBy("shingle", "band").agg(F.min("class").alias("head"), F.max("class").alias("tail")).where("head <> tail")
    lists = work.write(lists.join(heads.drop("tail"), ["shingle", "band"]), "lists")
    hubs = work.write(lists.groupBy("class").agg(F.min("head").alias("hub"), F.max("n").alias("n")), "hubs")
    reached = lists.join(hubs.drop("n"), "class").select("shingle", "band", "hub").distinct()
    members = lists.select("shingle", "band", "class").join(reached, ["shingle", "band"]).select("hub", "class").distinct()
    members = work.write(members.join(hubs.withColumnRenamed("hub", "own"), "class").select("hub", "class", "n", (F.col("own") == F.col("hub")).alias("is_query")), "members")
    parts = F.greatest(F.ceil(F.count("*") / BLOCK_CLASSES), F.ceil(F.sum("n") / BLOCK_SHINGLES))
    sizes = members.groupBy("hub").agg(parts.cast("int").alias("parts"))
    members = members.join(sizes, "hub")
    part = F.pmod(F.xxhash64("class"), "parts").cast("int")
    whole = members.where("parts = 1").select(F.xxhash64("hub").alias("block"), "class", "is_query")
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    cut = members.where("parts > 1").select("hub", "class", "is_query", part.alias("part"), "parts")
    asked = cut.where("is_query").select("hub", "part", "class", every).select(F.xxhash64("hub", "part", "other").alias("block"), "class", F.lit(True).alias("is_query"))
    given = cut.select("hub", "part", "class", every).select(F.xxhash64("hub", "other", "part").alias("block"), "class", F.lit(False).alias("is_query"))
    return whole.unionByName(asked.unionByName(given).groupBy("block", "class").agg(F.max("is_query").alias("is_query")))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Columns doc_id, n_shingles, component_id: the smallest document reachable by links.

    ``docs`` has doc_id (long) and text. The result is a written table.
    """
    spark = docs.sparkSession
    work = WorkTables(spark, "ngram-join")
    classes = work.write(shingle_classes(docs), "classes")
    postings = rare_postings(docs, frequent_shingles(classes))
    postings = work.write(_shared(postings), "postings")
    # Partners differ in size by a third at most: they share one of two neighbouring size bands.
    band = F.floor(F.log(F.col("n").cast("double")) / math.log(100 / SIMILARITY))
    blocks = work.write(_blocks(postings.select("shingle", "class", "n", F.explode(F.array(band, band + 1)).alias("band")), work), "blocks")

    first = classes.where("class >= 0").groupBy("class").agg(F.min("doc_id").alias("doc_id"))
    needed = work.write(blocks.select("class").distinct().join(first, "class"), "needed")
    bitmaps = map_arrow(_texts_of(docs, needed), _bitmap_rows, "class long, n long, bits binary")
    blocks = work.write(screen_blocks(blocks.join(bitmaps, "class")), "screened")
    needed = work.write(blocks.select("class").distinct().join(first, "class"), "searched")
    sets = map_arrow(_texts_of(docs, needed), _set_rows, "class long, shingles binary")
    links = search_blocks(blocks.join(sets, "class"))
    groups = connected_components(links, work)

    # A component is named by its smallest document; classes without links stand alone.
    named = classes.select("doc_id", "n_shingles", "class").join(groups, F.col("class") == F.col("node"), "left")
    named = named.select("doc_id", "n_shingles", F.coalesce("component", "class").alias("component"))
    least = named.where("component >= 0").groupBy("component").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("size")).where("size > 1")
    named = named.join(least.drop("size"), "component", "left")
    return work.finish(named.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _shared(postings: DataFrame) -> DataFrame:
    """Entries of the lists that hold at least two classes, from one shuffle; a few may occur twice."""
    lists = Window.partitionBy("shingle").orderBy("class")
    near = postings.select("*", F.lag("class").over(lists).alias("before"), F.lead("class").over(lists).alias("after"))
    return near.where("before <> class or after <> class").drop("before", "after")


def _texts_of(docs: DataFrame, needed: DataFrame) -> DataFrame:
    """(class, text) of the documents that stand for their class."""
    return docs.select("doc_id", "text").join(broadcast_if_small(needed), "doc_id").select("class", "text")


def _bitmap_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    classes = batch.column("class")
    for first, shingles, bounds in shingle_sets(batch.column("text"), SHINGLE_WORDS):
        bits = [bitmap(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        yield {"class": classes.slice(first, len(bounds) - 1), "n": np.diff(bounds), "bits": bits}


def _set_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    classes = batch.column("class")
    for first, shingles, bounds in shingle_sets(batch.column("text"), SHINGLE_WORDS):
        yield {"class": classes.slice(first, len(bounds) - 1), "shingles": [shingles[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]}


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return near_duplicates(read(spark, data_dir, "documents"))
