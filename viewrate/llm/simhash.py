"""Near-duplicate documents by SimHash, found on a grid of bit counts.

A fingerprint has a bit set where over half of a document's shingle hashes do.  Its 64 bits fall into
segments, and the ones in each segment place it in a space where the Manhattan distance of two
fingerprints never exceeds the number of bits they differ in.  The steps:

* equal fingerprints form a class, and only classes are compared;
* two fingerprints that differ in ``bits`` bits share the bit counts of all but ``bits`` of the segment
  groups, so a class is posted to one grid cell per choice of the groups that remain;
* within a cell, classes are sorted by their number of ones, and only those within ``bits`` ones of each
  other are compared, bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from viewrate.llm.blocks import Forest, compared, ends, groups
from viewrate.llm.graph import components
from viewrate.llm.tables import kept, read_corpus, with_class
from viewrate.llm.words import slices

SHINGLE, SEED, BITS = 4, 42, 4
#: Groups of segments beyond those that may differ; more of them make smaller cells, but more cells per document.
SHARED_GROUPS = 3
#: Classes of a cell that one side of a comparison holds, and cells above so many are searched one by one.
CELL_BLOCK, LARGE_CELL = 1 << 18, 2_048
#: Hashes whose set bits are added up in 16-bit lanes.
LANE_ROWS = 50_000

_FOLD = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))
_LANES = np.uint64(0x0001000100010001)


def fingerprints_of(texts: list[str | None]) -> np.ndarray:
    """SimHash of each text over the XXH64 of its shingles; 0 for a text without words."""
    plain = [b" ".join((t or "").encode().translate(_FOLD).split()) for t in texts]
    hashes: list[int] = []
    counts = np.zeros(len(plain), np.int64)
    for i, text in enumerate(plain):
        space = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
        begins, closes = [0, *(space + 1).tolist()], [*space.tolist(), len(text)]
        before = len(hashes)
        if len(begins) > SHINGLE:
            hashes += [xxh64_intdigest(text[a:b], SEED) for a, b in zip(begins, closes[SHINGLE - 1 :], strict=False)]
        elif text:
            hashes.append(xxh64_intdigest(text, SEED))
        counts[i] = len(hashes) - before
    return _majority(np.array(hashes, np.uint64), counts)


def _majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The bits set in over half of each run of hashes."""
    found, some = np.zeros(len(counts), np.uint64), np.flatnonzero(counts)
    if not len(some):
        return found
    first = (np.cumsum(counts) - counts)[some]
    cuts = np.union1d(first, np.arange(0, len(hashes), LANE_ROWS))
    for shift in range(16):
        lanes = np.add.reduceat(hashes >> np.uint64(shift) & _LANES, cuts)
        for lane in range(0, 64, 16):
            ones = np.add.reduceat((lanes >> np.uint64(lane) & np.uint64(0xFFFF)).astype(np.int64), np.searchsorted(cuts, first))
            found[some] |= (2 * ones > counts[some]).astype(np.uint64) << np.uint64(shift + lane)
    return found


def fingerprints(documents: DataFrame) -> DataFrame:
    """``doc_id, bits`` of every document; ``bits`` is the fingerprint as a signed long."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(fingerprints_of(part["text"].to_pylist()).view(np.int64))], ["doc_id", "bits"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, bits long")


def cells(bits: np.ndarray, differ: int = BITS) -> np.ndarray:
    """Grid cells of each fingerprint: one per choice of ``SHARED_GROUPS`` groups of two-bit segments."""
    pairs = [(bits >> np.uint64(at) & np.uint64(1)) + (bits >> np.uint64(at + 1) & np.uint64(1)) for at in range(0, 64, 2)]
    group = []
    for own in np.array_split(np.arange(32), differ + SHARED_GROUPS):
        value = np.zeros(len(bits), np.uint64)
        for segment in own:
            value = value * np.uint64(3) + pairs[segment]
        group.append(value)
    size = np.uint64(3 ** -(-32 // len(group)))
    found = []
    for number, chosen in enumerate(combinations(group, SHARED_GROUPS)):
        cell = np.full(len(bits), number, np.uint64)
        for value in chosen:
            cell = cell * size + value
        found.append(cell)
    return np.stack(found, axis=1)


def _posted(classes: DataFrame, differ: int) -> DataFrame:
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = cells(batch["bits"].to_numpy().view(np.uint64), differ)
            row = np.repeat(np.arange(len(part)), part.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(part.ravel().view(np.int64)), batch["doc_id"].take(pa.array(row)), batch["bits"].take(pa.array(row))], ["part", "doc_id", "bits"])

    return classes.select("doc_id", "bits").mapInArrow(post, "part long, doc_id long, bits long")


def _connect(batches: Iterator[pa.RecordBatch], differ: int) -> Iterator[pa.RecordBatch]:
    """Connect classes of a cell whose fingerprints differ in ``differ`` bits at most."""
    for table in groups(batches):
        end, bits = ends(table), table["bits"].to_numpy().view(np.uint64)
        ones = np.bitwise_count(bits).astype(np.int64)
        order = np.lexsort((ones, end))
        end, bits, ones, forest = end[order], bits[order], ones[order], Forest(len(order))
        begins = np.unique(end, return_index=True)[1]
        large = end[begins] - begins > LARGE_CELL
        for a, b in zip(begins[large].tolist(), end[begins[large]].tolist(), strict=True):
            _search(bits[a:b], a, forest, differ)
        at, apart = np.flatnonzero(np.repeat(~large, end[begins] - begins)), 1
        while len(at := at[at + apart < end[at]]) and len(at := at[ones[at + apart] - ones[at] <= differ]):
            for i in at[np.bitwise_count(bits[at] ^ bits[at + apart]) <= differ].tolist():
                forest.join(i, i + apart)
            apart += 1
        yield forest.links(table["doc_id"].to_numpy()[order])


def _search(bits: np.ndarray, at: int, forest: Forest, differ: int) -> None:
    """Connect the fingerprints of one large cell, whose rows begin at ``at``.

    Groups of copies hold many that differ in one bit, which a sorted list finds at once; then only
    what lies outside the largest connected group is compared with the whole cell.
    """
    order = np.argsort(bits)
    sorted_bits = bits[order]
    for bit in range(64):
        flipped = bits ^ np.uint64(1 << bit)
        found = np.minimum(np.searchsorted(sorted_bits, flipped), len(bits) - 1)
        for i in np.flatnonzero((sorted_bits[found] == flipped) & (flipped > bits)).tolist():
            forest.join(at + i, at + int(order[found[i]]))
    forest.settle()
    roots = forest.up[at : at + len(bits)]
    names, counts = np.unique(roots, return_counts=True)
    for i in np.flatnonzero(roots != names[counts.argmax()]).tolist():
        for j in np.flatnonzero(np.bitwise_count(bits ^ bits[i]) <= differ).tolist():
            forest.join(at + i, at + j)


def near_fingerprints(documents: DataFrame, differ: int = BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents are linked if their fingerprints differ in ``differ`` bits or fewer; a component is what links
    reach, named after its least id.  Null, empty and blank texts have fingerprint 0 and are linked like
    any other.  A row without an id links nothing and has no component; rows that repeat an id are
    fingerprinted each.  No documents give no rows.  Other columns are ignored.
    """
    signed = kept(fingerprints(documents))
    classes = kept(signed.groupBy("bits").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")))
    posted = _posted(classes.where("doc_id IS NOT NULL"), differ)
    # One row for every CELL_BLOCK posted rows at most, so it stays small beside what it is joined to
    crowded = posted.groupBy("part").agg(F.count("*").alias("n")).where(F.col("n") > CELL_BLOCK)
    blocks = F.ceil(F.coalesce("n", F.lit(1)) / CELL_BLOCK)
    links = components(compared(posted.join(F.broadcast(crowded), "part", "left"), blocks, lambda batches: _connect(batches, differ)))
    named = kept(classes.join(links, F.col("doc_id") == F.col("node"), "left").select("bits", "n", F.coalesce("root", "doc_id").alias("component")))
    return with_class(signed, named, ["bits"]).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.when(F.col("doc_id").isNotNull(), F.col("component")).alias("component_id"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints and components of the documents table."""
    return near_fingerprints(read_corpus(spark, tables_dir, "documents"))
