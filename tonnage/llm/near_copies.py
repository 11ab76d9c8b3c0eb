"""Near duplicates by weighted minwise hashing of word shingles.

A text is the multiset of its runs of five words. Its signature comes from hierarchical Poisson
processes over the discretised weights (BagMinHash): every shingle has a process for each of the weight
intervals 0-1, 1-2, 2-4, 4-8 and so on. A point has a time, a signature component and a weight
level, all drawn from hashes; it counts if its level is below the shingle's weight. Each
component keeps its earliest point. Two signatures agree in a component with a probability equal
to the weighted Jaccard similarity. Points are drawn in the order of time and only until every component
has one, so a long text costs little more than reading it.

Texts that agree in a band of components are candidates. First, each text is compared with one lead: of
the texts it shares bands with, the one that most others share bands with, too. In a group of copies
that were edited apart, that is mostly their original, so even a large group is soon one class. Then
every band that still holds several classes is settled: each pair of texts of different
classes in it is compared on the full multisets. Only groups of texts that resemble each other without
being near duplicates cost pairwise work. Equal multisets are one text from the start. Links of at
least ``SIMILARITY`` make classes.

Texts with fewer than five words have one shingle of all their words. Null texts and texts
without words are classes of their own, as are rows without an id. Rows that repeat an id are one
document with several texts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .caches import keep, release_others
from .components import components, nearly_components
from .staging import staged

WORDS = 5
SIMILARITY = 0.8
# At a similarity of 0.8 a pair shares none of 24 bands of 5 components in 1 of 14,000 cases.
BANDS, ROWS = 24, 5
# Texts of a band that are compared with as many others in one group.
GROUP_TEXTS = 500
# Bits of the filter that tells which texts share a band, sent to every worker (8 MB).
FILTER_BITS = 1 << 26
# Shingles, and a thousand points for each text, that are held at a time.
SIGNED_TOGETHER = 400_000
_STEP, _A, _B = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _A
    x = (x ^ (x >> np.uint64(27))) * _B
    return x ^ (x >> np.uint64(31))


@cache
def _in_words() -> np.ndarray:
    """Whether each code point is a letter, a digit or an underscore."""
    return np.array([chr(c).isalnum() or c == ord("_") for c in range(sys.maxunicode + 1)])


@cache
def _values() -> np.ndarray:
    """A random number for each code point."""
    return _mix(np.arange(1, sys.maxunicode + 2, dtype="u8") * _STEP)


@cache
def _powers(base: int, exponent: int) -> np.ndarray:
    """Powers of ``base`` from 0 up to ``2 ** exponent``."""
    out = np.full(2**exponent + 1, base, "u8")
    out[0] = 1
    return np.multiply.accumulate(out)


def _release() -> None:
    for cached in (_in_words, _values, _powers):
        cached.cache_clear()


def _words(text: str) -> np.ndarray:
    """A 64-bit hash of each word of ``text``."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "u4")
    inside = np.zeros(len(points) + 2, bool)
    inside[1:-1] = _in_words()[points]
    starts, ends = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2).T
    exponent = max(12, len(points).bit_length())
    # A word is the difference of two running sums, moved to the start of the text.
    sums = np.zeros(len(points) + 1, "u8")
    np.cumsum(_values()[points] * _powers(int(_A), exponent)[: len(points)], out=sums[1:])
    return _mix((sums[ends] - sums[starts]) * _powers(pow(int(_A), -1, 2**64), exponent)[starts])


def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct runs of five words in lower case, and how often each occurs."""
    words = _words(text.lower())
    n = min(WORDS, len(words))
    if not n:
        return words, np.zeros(0, "i8")
    runs = np.zeros(len(words) - n + 1, "u8")
    for i in range(n):
        runs = runs * _STEP + words[i : i + len(runs)]
    return np.unique(_mix(runs), return_counts=True)


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype("f8") + 1) / 2**53


def signatures(bags: list[tuple[np.ndarray, np.ndarray]], size: int = BANDS * ROWS) -> np.ndarray:
    """For each multiset (distinct shingles and their counts, at least one), the earliest point of each
    component, as a 64-bit hash. All are drawn together, which saves most of the time for short texts."""
    keys, counts = (np.concatenate(x) for x in zip(*bags))
    owners = np.repeat(np.arange(len(bags)), [len(k) for k, _ in bags])
    # One process for each shingle and weight interval: its hash, its length, how much of it counts, and its text.
    processes, low, high = [], 0, 1
    while len(keys):
        processes.append((_mix(keys + np.uint64(high * int(_STEP) % 2**64)), np.full(len(keys), float(high - low)), np.minimum(counts, high) - low, owners))
        more = counts > high
        keys, counts, owners, low, high = keys[more], counts[more], owners[more], high, 2 * high
    seeds, rates, inside, owners = (np.concatenate(x) for x in zip(*processes))
    until = size * (np.log(size) + 3) / np.bincount(owners, inside)
    out, filled = np.zeros((len(bags), size), "u8"), np.zeros((len(bags), size), bool)
    while len(seeds):
        seed, process, points = seeds, np.arange(len(seeds)), []
        left = until[owners] * rates  # of the process, at a rate of one
        while len(seed):
            seed = _mix(seed + _STEP)
            left = left + np.log(_uniform(seed))
            early = np.flatnonzero(left >= 0)
            seed, process, left = seed[early], process[early], left[early]
            points.append((seed, process, left))
        seed, process, left = (np.concatenate(x) for x in zip(*points))
        rate, part, owner = rates[process], inside[process], owners[process]
        time = until[owner] - left / rate
        partly = np.flatnonzero(part < rate)
        over = partly[_uniform(_mix(seed[partly] ^ _A)) * rate[partly] > part[partly]]
        time, seed, owner = (np.delete(x, over) for x in (time, seed, owner))
        order = np.argsort(-time)  # the earliest is written last
        seed, owner = seed[order], owner[order]
        component = (_mix(seed ^ _B) % np.uint64(size)).astype("i8")
        out[owner, component], filled[owner, component] = seed, True
        # Texts with an empty component are drawn again, for longer.
        again = ~filled.all(axis=1)[owners]
        seeds, rates, inside, owners = seeds[again], rates[again], inside[again], owners[again]
        until *= 2
    return out


def bands(found: np.ndarray) -> np.ndarray:
    """A hash of each band of each signature."""
    rows, out = found.reshape(-1, BANDS, ROWS), np.arange(BANDS, dtype="u8")
    for i in range(ROWS):
        out = _mix(out + rows[:, :, i] + _STEP)
    return out.astype("i8")


def _signatures(texts: DataFrame) -> DataFrame:
    """``id, bag, bands, signature``: a hash of the multiset, of each band, and 16 bits of each component."""

    def signed(ids: list, bags: list) -> pa.RecordBatch:
        full = [bag for bag in bags if len(bag[0])]
        found = signatures(full) if full else np.zeros((0, BANDS * ROWS), "u8")
        valid = np.array([len(bag[0]) > 0 for bag in bags])
        whole = [int(_mix(keys * counts.astype("u8") + _mix(keys)).sum(dtype="u8").astype("i8")) if len(keys) else None for keys, counts in bags]
        lists = []
        for values in (bands(found), found.astype("u2").astype("i2")):
            ends = np.concatenate([[0], valid.cumsum() * values.shape[1]]).astype("i4")
            lists.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()), mask=pa.array(~valid)))
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(whole, pa.int64()), *lists], ["id", "bag", "bands", "signature"])

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_others("near copies")
        keep("near copies", _release)
        for batch in batches:
            ids, bags, held = [], [], 0
            for key, text in zip(batch.column(0), batch.column(1)):
                ids.append(key.as_py())
                bags.append(shingles(text.as_py() or ""))
                held += len(bags[-1][0]) + 1000
                if held >= SIGNED_TOGETHER:
                    yield signed(ids, bags)
                    ids, bags, held = [], [], 0
            if ids:
                yield signed(ids, bags)

    return texts.mapInArrow(sign, "id long, bag long, bands array<long>, signature array<short>")


def _bit() -> Column:
    """The place of an id in the filter, counted from 1."""
    return F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)) + 1


def _multisets(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """``id, items``: the text's shingles, the second and later occurrences as items of their own.

    All texts with one of ``ids`` have a row, and few others do: a filter of fixed size says where they are read, so texts aren't
    moved to find their ids.
    """
    marks = ids.groupBy(F.bitmap_bucket_number(_bit()).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(_bit())).alias("bits")).toArrow()
    wanted = np.zeros(FILTER_BITS // 8, "u1").reshape(-1, 4096)
    for part, bits in zip(*marks.columns):
        wanted[part.as_py() - 1] = np.frombuffer(bits.as_buffer(), "u1")
    shared = texts.sparkSession.sparkContext.broadcast(wanted.ravel())

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = batch.column(2).to_numpy() - 1
            batch = batch.filter(pa.array(shared.value[bit >> 3] >> (bit & 7).astype("u1") & 1 == 1))
            rows = []
            for text in batch.column(1):
                keys, counts = shingles(text.as_py() or "")
                nth = np.arange(counts.sum()) - np.repeat(counts.cumsum() - counts, counts)
                rows.append(np.unique(_mix(np.repeat(keys, counts) + nth.astype("u8") * _STEP).astype("u4").astype("i4")))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.int32()))], ["id", "items"])

    return texts.where("id IS NOT NULL").select("id", "text", _bit().alias("bit")).mapInArrow(read, "id long, items array<int>")


def _alike(pairs: DataFrame, signatures: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (``a, b``) whose multisets are at least that similar."""
    # Pairs whose signatures agree in far fewer components (five standard deviations) than such texts do aren't read.
    size = BANDS * ROWS
    least = size * similarity - 5 * (size * similarity * (1 - similarity)) ** 0.5
    signed = pairs.join(signatures.toDF("b", "signature_b"), "b").join(signatures.toDF("a", "signature_a"), "a")
    agree = F.size(F.filter(F.zip_with("signature_a", "signature_b", lambda x, y: x == y), lambda same: same))
    likely = signed.where(agree >= least).select("a", "b")
    both = likely.join(items.toDF("b", "items_b"), "b").join(items.toDF("a", "items_a"), "a")
    # Texts whose lengths differ too much can't be alike.
    sizes = F.least(F.size("items_a"), F.size("items_b")) >= similarity * F.greatest(F.size("items_a"), F.size("items_b"))
    common = F.size(F.array_intersect("items_a", "items_b"))
    return both.where(F.when(sizes, common >= similarity * (F.size("items_a") + F.size("items_b") - common))).select("a", "b")


def _links(group: pa.Table, similarity: float) -> pa.Table:
    """Links that join the classes of a group: each text with ``minor`` is compared with those with ``member``."""
    ids, classes, member, minor = (group.column(c).to_numpy().copy() for c in ("id", "class", "member", "minor"))
    items = group.column("items").combine_chunks()
    sizes = items.value_lengths().to_numpy()
    starts = sizes.cumsum(dtype="i8") - sizes
    keys, numbers = np.unique(items.flatten().to_numpy(), return_inverse=True)
    a, b, marked = [], [], np.zeros(len(keys), "i4")
    for i in np.flatnonzero(minor):
        apart = member & (classes != classes[i])
        if not apart.any():
            continue
        own = numbers[starts[i] : starts[i] + sizes[i]]
        marked[own] = 1
        common = np.add.reduceat(marked[numbers], starts)
        marked[own] = 0
        alike = np.flatnonzero(apart & (common >= similarity * (sizes[i] + sizes - common)))
        # One link to each class is enough; from here on they are one.
        joined, first = np.unique(classes[alike], return_index=True)
        a += [ids[i]] * len(first)
        b += ids[alike[first]].tolist()
        classes[np.isin(classes, joined)] = classes[i]
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _settled(members: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    """Links (``a, b``) between the classes that meet in a band. ``members``: ``band, id, class``."""
    # Of two texts of different classes, one at least is outside the band's largest class.
    ids = F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("ids")
    counts = members.groupBy("band", "class").agg(F.count("*").alias("n"), ids)
    largest = F.max(F.struct("n", "class")).alias("largest")
    mixed = counts.groupBy("band").agg(F.sum("n").alias("n"), F.sum("ids").alias("ids"), largest).where("n > largest.n")
    # Bands with the same texts are settled once.
    mixed = mixed.groupBy("n", "ids").agg(F.min(F.struct("band", "largest")).alias("one")).select(
        F.col("one.band").alias("band"),
        F.col("one.largest.class").alias("largest"),
        F.ceil(F.col("n") / GROUP_TEXTS).cast("int").alias("parts"),
        F.ceil((F.col("n") - F.col("one.largest.n")) / GROUP_TEXTS).cast("int").alias("minor_parts"),
    )
    part, minor_part = F.pmod(F.xxhash64("id"), "parts").cast("int"), F.pmod(F.xxhash64("id"), "minor_parts").cast("int")
    own = members.join(mixed, "band").withColumn("own", part).withColumn("own_minor", F.when(F.col("class") != F.col("largest"), minor_part))
    # A text meets all minor parts as a member of its own part, and all parts as one of its minor part.
    as_member = F.transform(F.sequence(F.lit(0), F.col("minor_parts") - 1), lambda m: F.struct(F.col("own").alias("part"), m.alias("minor_part")))
    as_minor = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct(p.alias("part"), F.col("own_minor").alias("minor_part")))
    places = F.when(F.col("own_minor").isNull(), as_member).otherwise(F.array_union(as_member, as_minor))
    dealt = own.join(items.where(F.size("items") > 0), "id").select("band", F.explode(places).alias("place"), "id", "class", "own", "own_minor", "items")
    dealt = dealt.select(
        "band",
        "place.*",
        "id",
        "class",
        (F.col("own") == F.col("place.part")).alias("member"),
        F.col("own_minor").eqNullSafe(F.col("place.minor_part")).alias("minor"),
        "items",
    )
    return dealt.groupBy("band", "part", "minor_part").applyInArrow(lambda group: _links(group, similarity), "a long, b long")


def _classes(signed: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """``node, component`` of the texts linked to others. ``signed``: ``id, bands, signature``."""
    members = signed.select(F.explode("bands").alias("band"), "id")
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = staged(members.join(shared, "band"), "near-copies")
    items = staged(_multisets(texts, members), "near-copies")
    company = members.groupBy("id").agg(F.sum("n").alias("company"))
    leads = members.join(company, "id").groupBy("band").agg(F.max(F.struct("company", "id")).alias("lead"))
    pairs = members.join(leads, "band").where("id != lead.id").groupBy(F.col("id").alias("b")).agg(F.max("lead")["id"].alias("a")).select("a", "b")
    links = staged(_alike(pairs, signed.select("id", "signature"), items, similarity), "near-copies")
    # Classes in several parts only cost comparisons, so one round of merging is enough here.
    classes = nearly_components(links).toDF("id", "class")
    members = members.select("band", "id").join(classes, "id", "left").select("band", "id", F.coalesce("class", "id").alias("class"))
    return components(links.unionByName(_settled(staged(members, "near-copies"), items, similarity)))


def near_copy_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: its id, ``class_id`` (the smallest id of its class) and ``kept`` (whether it is that one)."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = staged(_signatures(texts), "near-copies")
    usable = F.col("id").isNotNull() & F.col("bag").isNotNull()
    first = F.min(F.struct("id", "bands", "signature")).alias("first")
    distinct = staged(signed.where(usable).groupBy("bag").agg(first).select("bag", "first.*").withColumnRenamed("id", "first"), "near-copies")
    found = _classes(distinct.select(F.col("first").alias("id"), "bands", "signature"), texts, similarity)
    classes = distinct.select("bag", "first").join(found.toDF("first", "class"), "first", "left").select("bag", F.coalesce("class", "first").alias("first"))
    out = signed.select("id", F.when(usable, F.col("bag")).alias("bag")).join(classes, "bag", "left")
    class_id = F.coalesce("first", "id")
    return out.select(F.col("id").alias(id_col), class_id.alias("class_id"), F.col("id").eqNullSafe(class_id).alias("kept"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each class of near duplicates, columns unchanged."""
    gone = staged(near_copy_classes(docs, id_col, text_col, similarity).where("not kept").select(F.col(id_col).alias("gone")).distinct(), "near-copies")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).cast("long").alias("id"))
    return rows.join(gone, F.col("id") == F.col("gone"), "left_anti").select("row.*")
