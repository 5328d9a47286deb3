"""Near-duplicate documents by an exact Jaccard join over word shingles.

The join is a grouped prefix join.  Every document becomes the set of its word
shingles, sorted from rare to frequent.  Two sets can only be similar enough if
the short prefixes of that order share a shingle, so only prefixes are
compared, and of those only shingles that several documents hold, one of them
near enough to its start, are shuffled as rows.  Documents whose prefix, size and whole set agree form one group,
which takes part once.  Pairs of groups that share a prefix shingle are
filtered by exact bounds (sizes, positions, set signatures), expanded, and
verified on the whole sets.

A group of m near copies has m*m links, which nobody needs to see.  Two steps
avoid them: a shingle of many documents first pairs them with two of them only,
and of its likely partners each document is compared with one.  The documents
that this connects then count as one cluster, and afterwards only pairs from
different clusters are compared.  The clusters lose no link between texts that
were not connected already, so the components are exact.

Rarity comes from counters that shingles share.  It orders the work and has no
influence on the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateful.llm.components import components
from plateful.llm.filters import bits_for, hashed_counts, membership_filter, passes
from plateful.llm.words import SPACED, Texts, mix, row_of, shingles, split_words, text_groups
from plateful.runtime import checkpoint_dir
from plateful.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_PERCENT = 75
COUNT_SLOTS = 1 << 22
SLICE_ROWS = 1000
# Of a member's hash so many bytes are enough to tell it from the others of two sets.
_MEMBER_BYTES = 5
_SIGNATURE = [f"s{i}" for i in range(4)]
_LEAST_BITS = 256
# A token is a shingle's hash of 40 bits: the number of a block, and the rest.
_BLOCK_BITS, _REST_BITS = 12, 28
# A shingle of so many documents pairs all of them at once.
_FEW = 8
# So many earlier tokens tell whether two documents meet at one of them.
_EARLIER = 8


def _shingle_rows(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of the texts with repeats, and each row's bounds; a text
    of fewer words has one shingle, its whole sequence."""
    words = split_words(texts, SPACED)
    counts = np.diff(words.bounds)
    if not len(words.hashes):
        return np.zeros(0, np.uint64), np.zeros(len(counts) + 1, np.int64)
    found = np.zeros(len(words.hashes), np.uint64)
    full = shingles(words.hashes, size)
    found[: len(full)] = full
    kept = np.arange(len(found)) + size <= np.repeat(words.bounds[1:], counts)
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        start, stop = words.bounds[row], words.bounds[row + 1]
        found[start] = shingles(words.hashes[start:stop], int(stop - start))[0]
        kept[start] = True
    per_row = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return found[kept], np.concatenate([[0], np.cumsum(per_row)])


def _ordered_sets(column: pa.Array, size: int, levels: np.ndarray) -> Iterator[np.ndarray]:
    """Each text's set as sorted positive integers: the shingle's count level above 56 bits of its hash."""
    for texts in text_groups(column):
        found, bounds = _shingle_rows(texts, size)
        level = levels[(found & np.uint64(len(levels) - 1)).astype(np.int64)].astype(np.uint64)
        keys = ((level << np.uint64(56)) | (found >> np.uint64(8))).view(np.int64)
        for row in range(len(bounds) - 1):
            yield np.unique(keys[bounds[row] : bounds[row + 1]])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in pieces, so that a task holds the sets of few documents at once."""
    for batch in batches:
        for start in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def _prefix_size(size: int, percent: int) -> int:
    return size - -(-percent * size // 100) + 1 if size else 0


def _sets(docs: DataFrame, size: int, levels) -> DataFrame:
    """Size and two 64-bit fingerprints of each document's set."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            rows = [
                (len(s), int(mix(s).sum(dtype=np.uint64).view(np.int64)), int(mix(s ^ 0x5555).sum(dtype=np.uint64).view(np.int64)))
                for s in _ordered_sets(batch.column(1), size, levels.value)
            ]
            n, f, g = (np.array(x, np.int64) for x in zip(*rows)) if rows else (np.zeros(0, np.int64),) * 3
            yield pa.record_batch({"doc_id": batch.column(0), "n": n, "f": f, "g": g})

    return docs.mapInArrow(summarize, "doc_id long, n long, f long, g long")


def _prefixes(batch: pa.RecordBatch, size: int, percent: int, levels, chosen) -> tuple[np.ndarray, ...]:
    """Token, document, set size and position of each prefix shingle of the chosen documents."""
    ids = batch.column(0).to_numpy()
    keep = passes(chosen.value, ids)
    found = list(_ordered_sets(batch.column(1).filter(pa.array(keep)), size, levels.value))
    sizes = np.array([len(s) for s in found], np.int64)
    cut = np.array([_prefix_size(len(s), percent) for s in found], np.int64)
    position = np.arange(cut.sum()) - np.repeat(np.cumsum(cut) - cut, cut)
    # Short tokens take less room; those that then agree by chance only add pairs to verify.
    shingle = np.concatenate([s[:k] for s, k in zip(found, cut)]) if cut.sum() else np.zeros(0, np.int64)
    token = (mix(shingle) >> np.uint64(64 - _BLOCK_BITS - _REST_BITS)).astype(np.int64)
    return token, np.repeat(ids[keep], cut), np.repeat(sizes, cut), position


def _packed(marked: np.ndarray) -> pa.RecordBatch:
    """Sorted marked tokens as a row for each block, their bytes in planes, which compress better."""
    blocks, first = np.unique(marked >> (_REST_BITS + 1), return_index=True)
    rest = (marked & ((2 << _REST_BITS) - 1)).astype(np.uint32)
    rows = [part.view(np.uint8).reshape(-1, 4).T.tobytes() for part in np.split(rest, first[1:])] if len(rest) else []
    return pa.record_batch({"block": blocks, "tokens": pa.array(rows, pa.binary())})


def _ends_of_runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each of the sorted marked tokens is the first, and the last, of its token."""
    change = np.diff(marked >> 1) != 0
    edge = np.ones(min(1, len(marked)), bool)
    return np.concatenate([edge, change]), np.concatenate([change, edge])


def _shared_tokens(docs: DataFrame, size: int, percent: int, levels, chosen) -> DataFrame:
    """The tokens through which two of the chosen documents can be similar enough.

    Several documents have such a token in their prefixes, and the smallest of
    two similar sets has it near its start.  That mark is the lowest bit of a
    packed token.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for piece in _slices([batch]):
                token, _, sizes, position = _prefixes(piece, size, percent, levels, chosen)
                parts.append((token << 1) | (position * (100 + percent) <= sizes * (100 - percent)))
            marked = np.sort(np.concatenate(parts)) if parts else np.zeros(0, np.int64)
            first, last = _ends_of_runs(marked)
            yield _packed(marked[first | last])

    def shared(block: int, packed: list[bytes]) -> pa.RecordBatch:
        rest = [np.ascontiguousarray(np.frombuffer(x, np.uint8).reshape(4, -1).T).view(np.uint32).ravel() for x in packed]
        marked = np.sort(np.concatenate(rest)).astype(np.int64)
        first, last = _ends_of_runs(marked)
        found = marked[last & ~first & (marked & 1 == 1)] >> 1
        return pa.record_batch({"token": found | (block << _REST_BITS)})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, packed = -1, []
        for batch in batches:
            for block, tokens in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if block != current and packed:
                    yield shared(current, packed)
                    packed = []
                current = block
                packed.append(tokens)
        if packed:
            yield shared(current, packed)

    blocks = docs.mapInArrow(pack, "block long, tokens binary").repartition("block").sortWithinPartitions("block")
    return blocks.mapInArrow(merge, "token long")


def _postings(docs: DataFrame, size: int, percent: int, levels, chosen, shared) -> DataFrame:
    """A row for each prefix shingle of the chosen documents that passes ``shared``, a membership
    filter of tokens, with the set's size and the shingle's position."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            token, node, sizes, position = _prefixes(batch, size, percent, levels, chosen)
            held = passes(shared.value, token)
            yield pa.record_batch({"token": token[held], "node": node[held], "place": ((sizes << 32) | position)[held]})

    return docs.mapInArrow(post, "token long, node long, place long")


def _members_of(docs: DataFrame, size: int, levels, chosen, heads) -> DataFrame:
    """The chosen documents' whole sets, packed, and whether ``heads`` has the document too."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            keep = passes(chosen.value, batch.column(0).to_numpy())
            sets = _ordered_sets(batch.column(1).filter(pa.array(keep)), size, levels.value)
            packed = [mix(s).view(np.uint8).reshape(-1, 8)[:, :_MEMBER_BYTES].tobytes() for s in sets]
            node = batch.column(0).filter(pa.array(keep))
            yield pa.record_batch({"node": node, "members": pa.array(packed, pa.binary()), "head": pa.array(passes(heads.value, node.to_numpy()))})

    return docs.mapInArrow(pack, "node long, members binary, head boolean")


def _signatures(docs: DataFrame, size: int, levels, chosen) -> DataFrame:
    """The chosen documents' set sizes, with a wide signature of each set and a short one of 256 bits.

    Every member flips one bit of a signature, so two signatures differ in at
    most as many bits as the sets have members of their own.  A wide signature
    has one to two bits for each member, so that it tells long texts apart as
    well as short ones.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            keep = passes(chosen.value, batch.column(0).to_numpy())
            sizes, wide, short = [], [], []
            for s in _ordered_sets(batch.column(1).filter(pa.array(keep)), size, levels.value):
                bits = max(_LEAST_BITS, 1 << len(s).bit_length())
                flips = np.bincount((mix(s) & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
                sizes.append(len(s))
                wide.append(np.packbits((flips & 1).astype(np.uint8)).tobytes())
                short.append(np.packbits((flips.reshape(-1, _LEAST_BITS).sum(axis=0) & 1).astype(np.uint8)).view(np.int64))
            parts = np.array(short, np.int64).reshape(-1, len(_SIGNATURE))
            yield pa.record_batch({
                "node": batch.column(0).filter(pa.array(keep)), "size": pa.array(sizes, pa.int64()), "wide": pa.array(wide, pa.binary()),
                **{name: np.ascontiguousarray(parts[:, i]) for i, name in enumerate(_SIGNATURE)},
            })

    return docs.mapInArrow(sign, "node long, size long, wide binary, " + ", ".join(f"{s} long" for s in _SIGNATURE))


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two sets that share the shingle at ``place`` can be similar enough."""
    size_a, size_b = (F.shiftright(f"{x}.place", 32) for x in (a, b))
    left = F.least(*(F.shiftright(f"{x}.place", 32) - F.col(f"{x}.place").bitwiseAND(0xFFFFFFFF) for x in (a, b)))
    return left * (100 + percent) >= (size_a + size_b) * percent


def _members(packed: pa.Scalar) -> np.ndarray:
    rows = np.frombuffer(packed.as_buffer(), np.uint8).reshape(-1, _MEMBER_BYTES)
    return np.pad(rows, ((0, 0), (0, 8 - _MEMBER_BYTES))).view(np.int64).ravel()


def _differing_bits(x: pa.Scalar, y: pa.Scalar) -> int:
    """In how many bits two signatures differ, the wider one folded to the width of the other."""
    x, y = (np.frombuffer(s.as_buffer(), np.uint8) for s in (x, y))
    width = min(len(x), len(y))
    x, y = (np.bitwise_xor.reduce(s.reshape(-1, width), axis=0) for s in (x, y))
    return int(np.bitwise_count(x ^ y).sum(dtype=np.int64))


def _near(pairs: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """The pairs whose wide signatures allow enough similarity."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differing = np.array([_differing_bits(x, y) for x, y in zip(batch.column(3), batch.column(4))], np.int64)
            near = differing * (100 + percent) <= batch.column(2).to_numpy() * (100 - percent)
            yield pa.record_batch({"a": batch.column(0), "b": batch.column(1)}).filter(pa.array(near))

    narrow = signatures.select("node", "size", "wide")
    both = pairs.join(narrow.toDF("a", "m", "x"), "a").join(narrow.toDF("b", "n", "y"), "b")
    return both.select("a", "b", F.col("m") + F.col("n"), "x", "y").mapInArrow(compare, "a long, b long")


def _with_hubs(near: DataFrame) -> DataFrame:
    """Each document's pair with the partner that has the most partners itself."""
    ends = near.select("a", "b", F.explode(F.array("a", "b")).alias("node"))
    partners = ends.groupBy("node").agg(F.count("*").alias("partners")).withColumnRenamed("node", "other")
    other = F.when(F.col("node") == F.col("a"), F.col("b")).otherwise(F.col("a"))
    best = F.max(F.struct("partners", "other", "a", "b")).alias("best")
    return ends.withColumn("other", other).join(partners, "other").groupBy("node").agg(best).select("best.a", "best.b").distinct()


def _verified(pairs: DataFrame, docs: DataFrame, size: int, levels, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough; only the sets of these pairs are shuffled."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            linked = np.zeros(len(batch), bool)
            for i, (x, y) in enumerate(zip(batch.column(2), batch.column(3))):
                x, y = _members(x), _members(y)
                common = len(x) + len(y) - len(np.union1d(x, y))
                linked[i] = 100 * common >= percent * (len(x) + len(y) - common)
            yield pa.record_batch({"a": batch.column(0), "b": batch.column(1)}).filter(pa.array(linked))

    share = docs.sparkSession.sparkContext.broadcast
    heads = share(membership_filter(pairs.select("a")))
    wanted = share(membership_filter(pairs.select(F.explode(F.array("a", "b")))))
    sets = _members_of(docs, size, levels, wanted, heads).persist(StorageLevel.DISK_ONLY)
    both = (
        pairs.join(sets.where("head").select(F.col("node").alias("a"), F.col("members").alias("x")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("members").alias("y")), "b").select("a", "b", "x", "y")
    )
    links = both.mapInArrow(compare, "a long, b long").checkpoint()
    sets.unpersist()
    return links


def _with_earlier(postings: DataFrame) -> DataFrame:
    """The postings with ``earlier``, the first few tokens that the same set has before this one.

    Two sets that have one of these in common meet there already, as rarer
    shingles only leave them more room to be similar.
    """
    held = postings.groupBy("node", "cluster", F.shiftright("place", 32).alias("size")).agg(
        F.sort_array(F.collect_list(F.struct("place", "token"))).alias("held")
    )
    rows = held.select("node", "cluster", F.slice("held.token", 1, _EARLIER).alias("first"), F.posexplode("held").alias("rank", "at"))
    return rows.select("at.token", "node", "at.place", "cluster", F.slice("first", F.lit(1), F.col("rank")).alias("earlier"))


def _across(pairs: DataFrame, clusters: DataFrame) -> DataFrame:
    """The pairs whose documents are not in one cluster."""
    for node in ("a", "b"):
        pairs = pairs.join(clusters.toDF(node, f"of_{node}"), node, "left")
    return pairs.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT, count_slots: int = COUNT_SLOTS,
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents link when their shingle sets share at least ``min_percent`` of
    their union; the component id is the smallest document id that links reach.
    Letters A-Z count as lower case and words end at white space.  A text with
    fewer words than a shingle has one shingle, its whole word sequence.

    Null, empty and blank texts have no shingles and link with nothing.  Rows
    with a null id are kept, with a null component.  Rows that repeat an id are
    reported once each, in one component.  Other columns are ignored.
    ``count_slots`` is a power of two; a larger one makes the search faster on
    a larger corpus.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def hashes_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for group in text_groups(batch.column(0)):
            yield _shingle_rows(group, shingle_words)[0]

    levels = spark.sparkContext.broadcast(hashed_counts(texts.select("text"), hashes_of, count_slots))

    # Equal sets form a group, named by its smallest document.
    sets = _sets(texts, shingle_words, levels).persist(StorageLevel.DISK_ONLY)
    key = ["n", "f", "g"]
    groups = sets.where("n > 0 and doc_id is not null").groupBy(*key).agg(F.min("doc_id").alias("node"))
    chosen = spark.sparkContext.broadcast(membership_filter(groups.select("node")))
    known = texts.where("doc_id is not null")

    # Shingles that several groups have in their prefixes.
    several = _shared_tokens(known, shingle_words, min_percent, levels, chosen).persist(StorageLevel.DISK_ONLY)
    shared = spark.sparkContext.broadcast(membership_filter(several, bits_for(several.count())))
    postings = _postings(known, shingle_words, min_percent, levels, chosen, shared).join(several, "token").persist(StorageLevel.DISK_ONLY)
    holders = spark.sparkContext.broadcast(membership_filter(postings.select("node").distinct()))
    several.unpersist()
    signatures = _signatures(known, shingle_words, levels, holders).persist(StorageLevel.DISK_ONLY)

    # Each is paired with the groups that speak for the shingle: all if they are few, else one drawn by
    # hash and the one with the fewest rarer shingles, which of near copies is the least changed.
    drawn = F.xxhash64("node", "token").alias("h")
    rarer = (F.col("place").bitwiseAND(0xFFFFFFFF) / F.shiftright("place", 32)).alias("rarer")
    tokens = postings.groupBy("token").agg(
        F.count("*").alias("n"), F.min(F.struct(rarer, drawn, "node"))["node"].alias("x"), F.max(F.struct(drawn, "node"))["node"].alias("y"),
    )
    speakers = postings.join(tokens, "token").where((F.col("n") <= _FEW) | F.col("node").isin(F.col("x"), F.col("y")))
    spoken = (
        postings.alias("p").join(speakers.select("token", "node", "place").alias("q"), F.col("p.token") == F.col("q.token"))
        .where(F.col("p.node") != F.col("q.node")).where(_may_link("p", "q", min_percent))
        .select(F.least("p.node", "q.node").alias("a"), F.greatest("p.node", "q.node").alias("b")).distinct()
    )
    near = _near(spoken, signatures, min_percent).checkpoint()

    # Links of each group to one likely partner make clusters.
    first = _with_hubs(near).checkpoint()
    clusters = components(_verified(first, known, shingle_words, levels, min_percent))

    # What is left: pairs of groups from different clusters.
    busy = tokens.where(F.col("n") > _FEW).select("token")
    labelled = (
        postings.join(busy, "token", "left_semi").join(clusters, "node", "left")
        .withColumn("cluster", F.coalesce("component", "node")).drop("component").checkpoint()
    )
    mixed = labelled.groupBy("token").agg(F.min("cluster").alias("x"), F.max("cluster").alias("y")).where("x <> y").select("token")
    signed = (
        _with_earlier(labelled.join(mixed, "token", "left_semi"))
        .join(signatures.select("node", *_SIGNATURE), "node").persist(StorageLevel.DISK_ONLY)
    )
    differing = sum((F.bit_count(F.col(f"p.{s}").bitwiseXOR(F.col(f"q.{s}"))) for s in _SIGNATURE), F.lit(0))
    sizes = F.shiftright("p.place", 32) + F.shiftright("q.place", 32)
    others = (
        signed.alias("p").join(
            signed.alias("q"),
            (F.col("p.token") == F.col("q.token")) & (F.col("p.cluster") < F.col("q.cluster"))
            & _may_link("p", "q", min_percent) & (differing * (100 + min_percent) <= sizes * (100 - min_percent))
            & ~F.arrays_overlap("p.earlier", "q.earlier"),
        )
        .select(F.least("p.node", "q.node").alias("a"), F.greatest("p.node", "q.node").alias("b")).distinct()
    )
    left = (
        _across(near, clusters).union(_near(others, signatures, min_percent)).distinct()
        .join(first, ["a", "b"], "left_anti").checkpoint()
    )
    joined = _verified(left, known, shingle_words, levels, min_percent).union(clusters.toDF("a", "b"))
    found = components(joined).withColumnRenamed("component", "component_id")
    for table in (postings, signatures, signed):
        table.unpersist()

    members = groups.join(found, "node", "left").select(*key, F.coalesce("component_id", "node").alias("component_id"))
    return sets.join(members, key, "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )


def near_duplicate_documents(spark, data_dir: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
