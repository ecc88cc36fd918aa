"""Packs tokenised documents into full training sequences with a grouping genetic algorithm.

A document's tokens and one end token form an item.  Only an item longer than a sequence is cut:
its last pieces fill whole sequences, its first piece is what is left.  Everything shorter is packed
by islands, one Spark task each, over ids and lengths alone:

* an island breeds packings of its documents; a child takes whole well-filled sequences from one
  parent, drops the other parent's sequences that hold the same documents, and puts the displaced
  documents where they fit best;
* full sequences are settled, and the documents of the others move on to fewer, shared islands
  together with elite sequences of each island, which bring small documents to fill gaps with.
  Rounds go on until one island is left, so at most a few sequences of the whole corpus stay part
  full, or until a round settles next to nothing, as with documents that all exceed half a sequence.
"""

from __future__ import annotations

import math
import os
import random
import zlib
from collections.abc import Iterator
from functools import reduce
from itertools import count, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrate.llm.tables import kept, read_corpus
from viewrate.llm.tokens import id_encoder

CAPACITY, END_ID = 2048, 0
#: Documents of an island, packings it breeds, children without gain before it stops.
ISLAND, POPULATION, PATIENCE = 4096, 4, 12
#: A sequence with at most this share empty is settled; of each island, this share of them migrates.
SLACK, ELITE = 1 / 256, 1 / 32

#: Islands stop when a round leaves more than this share of its documents unsettled.
STALLED = 0.9

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = f"{PIECES}, row long, sequence_id long, offset long, settled boolean"


def token_pieces(documents: DataFrame, tokenizer_json: str, capacity: int = CAPACITY) -> DataFrame:
    """Each document's pieces with the checksum of their token ids (null text: the end token alone)."""
    with open(tokenizer_json, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())
    end = END_ID.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = id_encoder(shared.value)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = b"".join(encode(text.as_py() or "")) + end
                total = len(ids) // 4
                borders = [0, *range(total % capacity or capacity, total + 1, capacity)]
                rows += [(doc_id, i, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for i, (a, b) in enumerate(pairwise(borders))]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def best_fit(bins: list[list[int]], items: list[int], length: list[int], capacity: int) -> list[list[int]]:
    """Add items in the given order, each to the fullest sequence that still has room for it."""
    bins = [list(b) for b in bins]
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r: some sequence has room for r more tokens
    for i, b in enumerate(bins):
        room = capacity - sum(length[x] for x in b)
        by_room.setdefault(room, []).append(i)
        rooms |= 1 << room
    for x in items:
        fits = rooms >> length[x]
        if fits:
            room = length[x] + (fits & -fits).bit_length() - 1
            i = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[i].append(x)
        else:
            i, room = len(bins), capacity
            bins.append([x])
        room -= length[x]
        by_room.setdefault(room, []).append(i)
        rooms |= 1 << room
    return bins


def cross(a: list[list[int]], b: list[list[int]], length: list[int], capacity: int, draw: random.Random) -> list[list[int]]:
    """A child of two packings: whole well-filled sequences of ``b`` in ``a``, displaced items best-fitted."""
    full = capacity * (1 - SLACK)
    injected = [x for x in b if sum(length[i] for i in x) >= full and draw.random() < 0.5]
    taken = {i for x in injected for i in x}
    kept_bins, displaced = [], []
    for x in a:
        if taken.isdisjoint(x) and (sum(length[i] for i in x) >= full or draw.random() < 0.5):
            kept_bins.append(x)
        else:
            displaced += [i for i in x if i not in taken]
    return best_fit(injected + kept_bins, sorted(displaced, key=lambda i: -length[i]), length, capacity)


def evolve(length: list[int], whole: list[list[int]], capacity: int, draw: random.Random) -> list[list[int]]:
    """The best packing an island breeds; sequences in ``whole`` arrive packed."""
    def fitness(bins: list[list[int]]) -> tuple[int, int]:
        return len(bins), -sum(sum(length[i] for i in b) ** 2 for b in bins)

    least = max(math.ceil(sum(length) / capacity), sum(2 * n > capacity for n in length))
    packed = {i for b in whole for i in b}
    order = sorted((i for i in range(len(length)) if i not in packed), key=lambda i: -length[i])
    best = best_fit(whole, order, length, capacity)
    if len(best) == least:
        return best
    pool = [(fitness(best), best)]
    for _ in range(POPULATION - 1):
        mixed = sorted(range(len(length)), key=lambda i: -length[i] * draw.uniform(0.8, 1))
        child = best_fit([], mixed, length, capacity)
        pool.append((fitness(child), child))
    idle = 0
    while idle < PATIENCE and min(pool)[0][0] > least:
        (_, a), (_, b) = draw.sample(pool, 2)
        child = cross(a, b, length, capacity, draw)
        score, worst = fitness(child), max(range(len(pool)), key=lambda i: pool[i][0])
        idle = 0 if score < min(pool)[0] else idle + 1
        if score < pool[worst][0]:
            pool[worst] = (score, child)
    return min(pool)[1]


def _island(capacity: int, turn: int, last: bool):
    def pack(key: tuple, items: pa.Table) -> pa.Table:
        items = items.select(["doc_id", "piece", "start", "length", "ids_crc32", "row", "sequence_id"])
        items = items.sort_by([(c, "ascending") for c in ("doc_id", "piece", "start", "ids_crc32", "row")])
        length, came = items["length"].to_pylist(), items["sequence_id"].to_pylist()
        island, whole = key[0].as_py(), {}
        for i, s in enumerate(came):
            if s is not None:
                whole.setdefault(s, []).append(i)
        bins = evolve(length, list(whole.values()), capacity, random.Random(island))
        room = [capacity - sum(length[i] for i in b) for b in bins]
        full = [i for i, r in enumerate(room) if r <= capacity * SLACK]
        elite = set() if last else set(sorted(full, key=lambda i: (-len(bins[i]), i))[: int(len(full) * ELITE)])
        settled = set(range(len(bins))) if last else set(full) - elite
        sequence, offset, done = [None] * len(length), [0] * len(length), [False] * len(length)
        for i, b in enumerate(bins):
            at = 0
            for x in b:
                sequence[x] = (turn << 56) + (island << 24) + i if i in settled or i in elite else None
                offset[x], done[x] = at, i in settled
                at += length[x]
        return items.drop_columns("sequence_id").append_column("sequence_id", pa.array(sequence, pa.int64())).append_column("offset", pa.array(offset, pa.int64())).append_column("settled", pa.array(done))

    return pack


def pack_documents(documents: DataFrame, tokenizer_json: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` of every document's pieces.

    Pieces of a sequence lie next to each other from offset 0.  A null or empty text is its end token
    alone, repeated rows are packed each, other columns are ignored, an empty table gives no rows.
    """
    # Islands are dealt by a number of each row's own, since ids may be missing or repeated
    pieces = kept(token_pieces(documents, tokenizer_json, capacity).withColumn("row", F.monotonically_increasing_id()))
    alone = F.col("length") == capacity
    done = [pieces.where(alone).withColumns({"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})]
    left = pieces.where(~alone).withColumn("sequence_id", F.lit(None).cast("long"))
    before = math.inf
    for turn in count():
        rows = left.count()
        islands = math.ceil(rows / ISLAND)
        last = islands <= 1 or rows > STALLED * before
        before = rows
        together = F.coalesce("sequence_id", F.xxhash64("row"))  # an elite sequence travels whole
        dealt = left.withColumn("island", F.pmod(F.xxhash64(together), F.lit(max(1, islands))))
        placed = kept(dealt.groupBy("island").applyInArrow(_island(capacity, turn, last), PLACED))
        done.append(placed.where("settled").drop("settled"))
        left = placed.where("NOT settled").drop("settled", "offset")
        if last:
            break
    return reduce(DataFrame.unionByName, done).drop("row")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table packed into sequences of 2,048 tokens of the 50k byte-level vocabulary."""
    return pack_documents(read_corpus(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
