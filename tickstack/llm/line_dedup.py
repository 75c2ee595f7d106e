"""Remove lines that occur elsewhere, exactly or nearly.

Lines are compared by their character shingles: MinHash signatures cut into bands bring
similar lines together, one bit of each MinHash tells most chance meetings apart, the exact
Jaccard similarity decides, and distributed union-find joins the links into components. The
first line of each component stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstack.llm import hashing
from tickstack.llm.graph import saved
from tickstack.llm.sketch_dedup import compared_in_blocks, families, merged, split
from tickstack.sources.tables import table_path

# A shingle is this many bytes of the line's UTF-8, A-Z lower-cased.
SHINGLE = 5
SIMILARITY = 0.8

# Two lines of just that similarity share a band with a chance of 1 - (1 - 0.8^6)^19 = 99.7%.
# Long lines of one language have a tenth of their shingles in common; fewer rows would bring
# most of them together.
BANDS, ROWS = 19, 6

# Of the SKETCH bits that a line takes from its MinHashes, two lines of just that similarity differ in
# more than DIFFERENT with a chance of 3 in 100,000, two with a quarter of their shingles in common in 95%.
SKETCH, DIFFERENT = 64, 17

# Bands of more lines than this are not sorted out by sketches, but compared as a whole.
CROWD = 4096

# There is a part of the bands for so many bytes of text, about 400,000 entries (6 MB). An entry is two
# numbers: the last bits of the band's hash and of the line's id, and the line's sketch.
PART_BYTES, _ID_BITS = 1 << 22, 40

# Up to this many lines (16 MB) are looked up through a broadcast, more through a shuffle.
BROADCAST_LINES = 1_000_000

# Bits of a shingle's hash that are compared beside the number of its line.
_HASH_BITS = 52

_FACTORS = np.random.default_rng(7).integers(1 << 30, 1 << 32, BANDS * ROWS, np.uint32) | np.uint32(1)


def line_ids(line: Column) -> tuple[Column, Column]:
    """Two independent 64-bit hashes that name a line."""
    return F.xxhash64(line), F.xxhash64(F.lit("line"), line)


def shared_bands(lines: DataFrame, n_bytes: int) -> DataFrame:
    """``value``, a band of the MinHash signature, and ``short``, the end of the id, of those among the
    ``lines`` (id, text; ``n_bytes`` in all) that meet another there which may be similar by its sketch.
    Lines shorter than a shingle have no bands, as they have no near-duplicates.

    A line that often recurs in a batch is sent on once, so a very common one makes few entries."""
    parts = np.uint64(n_bytes // PART_BYTES + 1)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = np.unique(batch["id"].to_numpy(), return_index=True)
            found = [(np.zeros((0, BANDS), np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
            for first, offsets, data in hashing.runs(batch["text"].take(pa.array(rows))):
                long = np.flatnonzero(np.diff(offsets) >= SHINGLE)
                if len(long):
                    found.append((*_signatures(data, offsets[long], offsets[long + 1]), ids[first + long]))
            values, sketches, nodes = map(np.concatenate, zip(*found))
            yield _entries(values, sketches, nodes.view(np.uint64), parts)

    entries = lines.select("id", "text").mapInArrow(dealt, "part long, keys array<long>, sketches array<long>")
    return entries.groupBy("part").applyInArrow(_likely_lines, "value long, short long")


def _signatures(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band hashes, by row, and sketches of the lines that lie between ``starts`` and ``ends``."""
    hashes = np.append(hashing.shingles(data, SHINGLE) >> np.uint64(32), np.uint64(0)).astype(np.uint32)
    # Every other segment runs over the end of a line and is not used.
    segments = np.column_stack([starts, ends - SHINGLE + 1]).ravel()
    out, sketches = np.tile(np.arange(BANDS, dtype=np.uint64), (len(starts), 1)), np.zeros(len(starts), np.uint64)
    for number, factor in enumerate(_FACTORS):
        least = np.minimum.reduceat(hashes * factor, segments)[::2]
        out[:, number % BANDS] = hashing.mixed(out[:, number % BANDS] * np.uint64(31) + least)
        if number < SKETCH:
            sketches |= (hashing.mixed(least.astype(np.uint64)) & np.uint64(1)) << np.uint64(number)
    return out, sketches


def _entries(values: np.ndarray, sketches: np.ndarray, nodes: np.ndarray, parts: np.uint64) -> pa.RecordBatch:
    """The bands of some lines, one row for each part."""
    bits = np.uint64(_ID_BITS)
    part = ((values >> (np.uint64(64) - bits)) % parts).ravel()
    keys = (values << bits | nodes[:, None] & np.uint64((1 << _ID_BITS) - 1)).ravel()
    order = np.argsort(part)
    found, starts = np.unique(part[order], return_index=True)
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    lists = (pa.ListArray.from_arrays(offsets, numbers[order].view(np.int64)) for numbers in (keys, np.repeat(sketches, BANDS)))
    return pa.record_batch([pa.array(found.view(np.int64)), *lists], ["part", "keys", "sketches"])


def _changes(numbers: np.ndarray) -> np.ndarray:
    """Whether each of the sorted ``numbers`` is the first of its value."""
    return np.append(True, numbers[1:] != numbers[:-1])[: len(numbers)]


def _distinct(numbers: np.ndarray) -> np.ndarray:
    """The different ``numbers`` in order; sorting is many times faster than numpy's unique."""
    numbers = np.sort(numbers)
    return numbers[_changes(numbers)]


def _likely_lines(part: pa.Table) -> pa.Table:
    """The lines of each band in ``part`` whose sketch is close to that of another line there."""
    keys, sketches = (part[name].combine_chunks().flatten().to_numpy().view(np.uint64) for name in ("keys", "sketches"))
    order = np.argsort(keys)
    rows = order[_changes(keys[order])]
    keys, sketches = keys[rows], sketches[rows]
    values = keys >> np.uint64(_ID_BITS)
    starts = np.flatnonzero(_changes(values))
    sizes = np.diff(np.append(starts, len(values)))
    likely = np.repeat(sizes > CROWD, sizes)
    # Each line is compared with the next one of its band, then with the one after that, and so on.
    left, step = np.flatnonzero(~likely), 1
    ends = np.repeat(starts + sizes, sizes)
    while len(left := left[left + step < ends[left]]):
        close = left[np.bitwise_count(sketches[left] ^ sketches[left + step]) <= DIFFERENT]
        likely[close] = likely[close + step] = True
        step += 1
    bands = (np.uint64(part["part"][0].as_py()) << np.uint64(64 - _ID_BITS)) + values[likely]
    return pa.table({"value": bands.view(np.int64), "short": (keys[likely] & np.uint64((1 << _ID_BITS) - 1)).view(np.int64)})


def _slices(left: pa.Array, right: pa.Array) -> Iterator[tuple[int, int]]:
    """Slices of up to 1024 pairs of lines that bound the memory for their shingles."""
    ends, start = np.cumsum([np.asarray(pc.binary_length(lines), np.int64) for lines in (left, right)], axis=1).sum(axis=0), 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = min(start + 1024, max(start + 1, int(np.searchsorted(ends, before + hashing.RUN_BYTES, "right"))))
        yield start, stop
        start = stop


def _numbered_shingles(lines: pa.Array) -> np.ndarray:
    """Distinct shingles of each line: the line's number, then the first bits of the shingle's hash."""
    found = [np.zeros(0, np.int64)]
    for first, offsets, data in hashing.runs(lines):
        hashes = (hashing.shingles(data, SHINGLE) >> np.uint64(64 - _HASH_BITS)).view(np.int64)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(hashes)]
        # Shingles that run over the end of a line are none.
        inside = np.arange(len(hashes)) + SHINGLE <= offsets[row + 1]
        found.append((first + row[inside] << _HASH_BITS) + hashes[inside])
    return _distinct(np.concatenate(found))


def similar(a: Column, b: Column) -> Column:
    """Whether the Jaccard similarity of two lines' sets of shingles reaches the limit."""

    @F.arrow_udf("boolean")
    def close(left: pa.Array, right: pa.Array) -> pa.Array:
        out = np.zeros(len(left), bool)
        for start, stop in _slices(left, right):
            x, y = (_numbered_shingles(lines[start:stop]) for lines in (left, right))
            sizes, others, shared = (np.bincount(keys >> _HASH_BITS, minlength=stop - start) for keys in (x, y, np.intersect1d(x, y, assume_unique=True)))
            out[start:stop] = shared >= SIMILARITY * (sizes + others - shared)
        return pa.array(out)

    return close(a, b)


def lines_of(docs: DataFrame) -> DataFrame:
    """All lines of ``docs`` but blank ones, which have nothing but ASCII white space: doc_id, copy (a hash of the document's text), line
    (number from 0), text, and the line's names ``id`` and ``check``."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("copy"), F.posexplode(F.split("text", "\n")).alias("line", "text")).where(F.ltrim("text", F.lit(" \t\n\v\f\r")) != "")
    return lines.withColumns(dict(zip(("id", "check"), line_ids(F.col("text")))))


def _small(table: DataFrame, most: int = BROADCAST_LINES) -> DataFrame:
    """The saved ``table``, to be sent to all tasks if it has at most so many rows."""
    return F.broadcast(table) if table.count() <= most else table


def _shingle_sets(lines: pa.ChunkedArray) -> list[np.ndarray]:
    sets = []
    for _, offsets, data in hashing.runs(lines.combine_chunks()):
        hashes = hashing.shingles(data, SHINGLE).view(np.int64)
        sets += [_distinct(hashes[start : end - SHINGLE + 1]) for start, end in zip(offsets[:-1], offsets[1:])]
    return sets


def near_lines(lines: DataFrame, n_bytes: int) -> DataFrame:
    """``node`` (id) and ``root`` of every line that is linked with others.

    Any two lines that share a band and have close sketches are compared, unless links already join them. First the
    line of each band that meets most others, such as the original of many copies, is compared
    with the rest of the band. Where that leaves a band of three lines or more in several
    components, the lines outside the first one's component are compared with all others, block
    by block.
    """
    band, short = Window.partitionBy("value"), F.col("id").bitwiseAND((1 << _ID_BITS) - 1).alias("short")
    likely = saved(shared_bands(lines, n_bytes))
    wanted = _small(saved(likely.select("short").distinct()))
    # Lines whose ids end alike are told apart again here.
    texts = saved(lines.select("id", "text", short).join(wanted, "short").groupBy("id").agg(F.min("text").alias("text")))
    shared = saved(likely.join(texts.select(F.col("id").alias("node"), short), "short").select("node", "value").withColumn("size", F.count("*").over(band)))
    weights = shared.groupBy("node").agg(F.sum("size").alias("weight"))
    ranked = saved(shared.join(weights, "node").withColumn("rank", F.row_number().over(band.orderBy(F.desc("weight"), "node"))).drop("weight"))
    centres = ranked.where("rank = 1").select("value", F.col("node").alias("centre"))
    pairs = ranked.where("rank > 1").join(centres, "value").select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()
    compared = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    links = compared.where(similar(F.col("text_a"), F.col("text_b"))).select("a", "b")
    roots = merged(texts.select(F.col("id").alias("node"), F.col("id").alias("root")), links)
    family = families(split(ranked.where("size > 2"), roots))
    sets = texts.toDF("node", "values")
    roots = merged(roots, compared_in_blocks(family, sets, whole=True, size="octet_length(values)", read=_shingle_sets))
    linked = roots.where("node != root")
    return saved(linked.union(linked.select("root", "root").distinct()))


def line_classes(docs: DataFrame) -> DataFrame:
    """Every line of ``docs`` (doc_id, text) but blank ones: doc_id, copy, line, first_doc_id and
    first_line (the first of all lines that equal it or are linked with it) and kept.

    The order is that of doc_id, then of lines. Rows that are equal in id and text count as
    one document, and their lines are kept or not together.
    """
    lines = lines_of(docs)
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    near = _small(near_lines(lines, n_bytes).toDF("id", "root"))
    named = lines.select(F.struct("doc_id", "copy", "line").alias("place"), "id", "check").join(near, "id", "left")
    # Only lines without near-duplicates need the second hash to be told apart.
    named = named.select("place", F.coalesce("root", "id").alias("id"), F.when(F.col("root").isNull(), F.col("check")).otherwise(0).alias("check"))
    # Most lines are the only one of their class and need no look-up. The others' rows are wider than an id.
    first = saved(named.groupBy("id", "check").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    placed = named.join(_small(first, BROADCAST_LINES // 4), ["id", "check"], "left").select("place", F.coalesce("first", "place").alias("first"))
    return placed.select("place.*", F.col("first.doc_id").alias("first_doc_id"), F.col("first.line").alias("first_line"), (F.col("place") == F.col("first")).alias("kept"))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of every line of all documents, and whether it stays."""
    return line_classes(spark.read.parquet(table_path(tables_dir, "documents")))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with only the lines that :func:`line_classes` keeps, and n_chars to match.

    All rows stay, if need be with an empty text; a null text stays null."""
    removed = line_classes(docs).where(~F.col("kept")).groupBy("doc_id", "copy").agg(F.collect_set("line").alias("lines")).alias("removed")
    # The row is packed up, so that its columns cannot clash with those of the join.
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    joined = rows.join(removed, F.col("id").eqNullSafe(F.col("removed.doc_id")) & (F.col("hash") == F.col("removed.copy")), "left")
    left = F.filter(F.split("row.text", "\n"), lambda _, at: ~F.array_contains("lines", at))
    text = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(F.array_join(left, "\n"))
    row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return joined.select(row.alias("row")).select("row.*")
