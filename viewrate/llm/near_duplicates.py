"""Near-duplicate documents by an inverted join of MinHash signatures, confirmed on whole shingle sets.

A document's shingles are its runs of five words (A-Z lower-cased); a signature holds the least of
``COORDINATES`` hashes of them, so two documents agree in about as many coordinates as their
similarity says.  The steps:

* documents with equal shingle sets form a class, and its least document stands for it;
* a class is posted under its first coordinate values only: two signatures that agree in
  ``matches`` of all coordinates must agree in one of the first ``COORDINATES - matches + 1``;
* documents of a posting list are compared along its diagonals, pairs already connected are skipped,
  and each comparison leaves connections, never pairs;
* in each connected group, whole shingle sets decide which links hold, and the components of those
  links are the answer.

A long list or group is cut into blocks, to which each document goes once (see ``viewrate.llm.blocks``).  A long
list of documents that have little else in common is posted again under a second coordinate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrate.llm.blocks import Forest, compared, connected, ends, groups
from viewrate.llm.graph import components
from viewrate.llm.tables import kept, read_corpus, with_class
from viewrate.llm.words import Words, grams, mix, slices, split_words

SHINGLE, COORDINATES = 5, 32
#: Per cent of the union that linked documents share, and agreeing coordinates that make a candidate;
#: at similarity 0.85 one pair in 50,000 agrees in fewer.
SIMILAR, MATCHES = 85, 18
#: Documents of a posting list, and shingles of a group, that one side of a comparison holds, about.
LIST_BLOCK, SET_BLOCK = 2_048, 400_000
#: Blocks that become one where every pair of them must be compared: longer tasks, but fewer copies of each row.
WIDE = 16

_SEEDS = mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64))


def shingle_sets(words: Words) -> list[np.ndarray]:
    """Distinct shingle hashes of each text, sorted; a text of fewer than five words is one shingle."""
    runs, sets = grams(words.hashes, SHINGLE), []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= SHINGLE:
            sets.append(np.unique(runs[a : b - SHINGLE + 1]))
        else:  # the count keeps "a b" apart from longer texts
            sets.append(grams(words.hashes[a:b], b - a) + np.uint64(b - a) if b > a else np.zeros(0, np.uint64))
    return sets


def signatures(documents: DataFrame, matches: int = MATCHES) -> DataFrame:
    """``doc_id, n_shingles, total, posts, marks``: set size and checksum, posting values, 16 bits a coordinate."""
    n_posts = COORDINATES - matches + 1

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(split_words(part["text"], lower=True))
                size = np.array([len(s) for s in sets])
                some = np.flatnonzero(size)
                least = np.zeros((len(sets), COORDINATES), np.uint64)
                total = np.zeros(len(sets), np.uint64)
                if len(some):
                    flat, begins = np.concatenate(sets), (np.cumsum(size) - size)[some]
                    total[some] = np.add.reduceat(mix(flat), begins)
                    for k in range(COORDINATES):
                        least[some, k] = np.minimum.reduceat((flat ^ _SEEDS[2 * k]) * (_SEEDS[2 * k + 1] | np.uint64(1)), begins)
                posts = mix(least[:, :n_posts] + _SEEDS[:n_posts]).view(np.int64)
                marks = np.ascontiguousarray(mix(least).astype(np.uint16)).view(f"S{2 * COORDINATES}")
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.array(size, pa.int64()), pa.array(total.view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * n_posts, posts.ravel()), _binary(marks.view(np.uint8), 2 * COORDINATES),
                ], ["doc_id", "n_shingles", "total", "posts", "marks"])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(sign, "doc_id long, n_shingles long, total long, posts array<long>, marks binary")


def _binary(data: np.ndarray, width: int) -> pa.Array:
    data = np.ascontiguousarray(data).ravel()
    return pa.Array.from_buffers(pa.binary(), len(data) // width, [None, pa.py_buffer(np.arange(0, len(data) + 1, width, dtype=np.int32)), pa.py_buffer(data)])


def _marks(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint16).reshape(-1, COORDINATES)


def _connect(batches: Iterator[pa.RecordBatch], matches: int) -> Iterator[pa.RecordBatch]:
    """Connect rows of a posting list whose signatures agree in ``matches`` coordinates."""
    for table in groups(batches):
        end, marks = ends(table), _marks(table)
        forest = Forest(len(table), end, table["known"].to_numpy())
        own, cross = table["own"].to_numpy(), table["x"].to_numpy() != table["y"].to_numpy()
        at, apart = np.arange(len(table)), 1
        while len(at := at[at + apart < end[at]]):
            open_pairs = at[(forest.up[at] != forest.up[at + apart]) & ~(cross[at] & (own[at] == own[at + apart]))]
            agree = open_pairs[(marks[open_pairs] == marks[open_pairs + apart]).sum(axis=1) >= matches]
            for i in agree.tolist():
                forest.join(i, i + apart)
            if len(agree):
                forest.settle()
            apart += 1
        yield forest.links(table["doc_id"].to_numpy())


def _confirm(batches: Iterator[pa.RecordBatch], similar: int, matches: int) -> Iterator[pa.RecordBatch]:
    """Connect rows of a group whose whole shingle sets are similar enough."""
    for table in groups(batches):
        end, marks = ends(table), _marks(table)
        forest = Forest(len(table), end, table["known"].to_numpy())
        own, cross = table["own"].to_numpy(), table["x"].to_numpy() != table["y"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        size = np.array([len(s) for s in sets])
        for a in np.unique(end, return_index=True)[1].tolist():
            b = int(end[a])
            _, ids = np.unique(np.concatenate(sets[a:b]), return_inverse=True)
            begins = np.concatenate([[0], np.cumsum(size[a:b])])
            held = np.zeros(int(ids.max()) + 1, bool)
            for i in range(a, b - 1):
                root = forest.root(i)
                others = np.arange(i + 1, b)
                others = others[(forest.up[others] != root) & ~(cross[i] & (own[others] == own[i]))]
                others = others[(marks[others] == marks[i]).sum(axis=1) >= matches]
                if not len(others):
                    continue
                mine = ids[begins[i - a] : begins[i - a + 1]]
                held[mine] = True
                shared = np.array([np.count_nonzero(held[ids[begins[j - a] : begins[j - a + 1]]]) for j in others.tolist()])
                held[mine] = False
                linked = others[100 * shared >= similar * (size[i] + size[others] - shared)]
                for j in linked.tolist():
                    forest.join(i, j)
                if len(linked):
                    part = forest.up[a:b] - a
                    while (part[part] != part).any():
                        part = part[part]
                    forest.up[a:b] = part + a
        yield forest.links(table["doc_id"].to_numpy())


def _with_shingles(documents: DataFrame) -> DataFrame:
    """The rows with the sorted shingle hashes of ``text`` in its place."""
    rest = [c for c in documents.columns if c != "text"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = [s.tobytes() for s in shingle_sets(split_words(part["text"], lower=True))]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in rest), pa.array(sets, pa.binary())], [*rest, "shingles"])

    kinds = ", ".join(f"`{c}` {kind}" for c, kind in documents.dtypes if c != "text")
    return documents.mapInArrow(cut, f"{kinds}, shingles binary")


def _shared(posted: DataFrame) -> DataFrame:
    """Rows of posting lists that hold more than one, with the list's length ``n``."""
    return posted.join(posted.groupBy("part").agg(F.count("*").alias("n")).where("n > 1"), "part")


def _candidates(listed: DataFrame, matches: int) -> DataFrame:
    """Links among documents whose signatures agree in ``matches`` coordinates, found in their posting lists."""
    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _connect(batches, matches)

    blocks = F.ceil(F.col("n") / LIST_BLOCK)
    links, mixed = connected(kept(listed), blocks, connect)
    if mixed is not None:
        # The second coordinate that two documents agree in follows their first, by no more than the coordinates they may differ in
        later = F.sequence(F.col("at") + 1, F.lit(COORDINATES - matches + 1))
        again = mixed.drop("n").select("part", "doc_id", "marks", F.explode(later).alias("at"))
        value = F.substring("marks", 2 * F.col("at") + 1, F.lit(2))
        more, mixed = connected(kept(_shared(again.withColumn("part", F.xxhash64("part", "at", value)))), blocks, connect)
        links = links.unionByName(more)
        if mixed is not None:
            links = links.unionByName(compared(mixed, F.ceil(blocks / WIDE), connect))
    return links


def near_duplicates(documents: DataFrame, similar: int = SIMILAR, matches: int = MATCHES) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document.

    Documents are linked if their shingle sets share at least ``similar`` % of their union; a component is
    what links reach, named after its least id, and only that document is kept.  Only pairs that agree in
    ``matches`` coordinates are compared, so a lower ``similar`` needs fewer.  Texts without a word are
    linked with nothing and kept.  Rows without an id stand alone and are kept, with a null
    component; rows that repeat an id are one document.  Other columns are ignored.
    """
    same = ["total", "n_shingles", "post"]
    signed = kept(signatures(documents, matches)).withColumn("post", F.col("posts")[0])
    classes = signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same).agg(F.min("doc_id").alias("class_id"), F.count("*").alias("n"))
    classes = kept(classes)
    chosen = kept(signed.select("doc_id", *same, "posts", "marks").distinct().join(classes.select(F.col("class_id").alias("doc_id"), *same), ["doc_id", *same]))

    posted = chosen.select(F.posexplode("posts").alias("at", "part"), "doc_id")
    candidates = components(_candidates(_shared(posted).join(chosen.select("doc_id", "marks"), "doc_id"), matches))

    grouped = candidates.unionByName(candidates.select(F.col("root").alias("node"), "root").distinct())
    grouped = grouped.select(F.col("node").alias("doc_id"), F.col("root").alias("part")).join(chosen.select("doc_id", "n_shingles", "marks"), "doc_id")
    sizes = grouped.groupBy("part").agg(F.ceil(F.sum("n_shingles") / SET_BLOCK).alias("size"))
    texts = documents.select(F.col("doc_id").cast("long"), "text").join(grouped.drop("n_shingles").join(sizes, "part"), "doc_id")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _confirm(batches, similar, matches)

    links, mixed = connected(kept(_with_shingles(texts)), F.col("size"), confirm)
    links = components(links if mixed is None else links.unionByName(compared(mixed, F.ceil(F.col("size") / WIDE), confirm)))

    named = kept(classes.join(links, F.col("class_id") == F.col("node"), "left").select(*same, "n", F.coalesce("root", "class_id").alias("component")))
    found = with_class(signed.select("doc_id", *same), named, same).withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")))
    return found.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of the documents table."""
    return near_duplicates(read_corpus(spark, tables_dir, "documents"))
