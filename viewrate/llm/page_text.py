"""Main text of web pages, by a recurrent network that labels every block in the light of the others.

A page is a sequence of leaf blocks.  Each block is a vector: hashed tags and names on its path, hashed
words, length and share of linked text.  A bidirectional LSTM in numpy reads the sequence both
ways, so a paragraph between an article's paragraphs and the same paragraph among reader comments get
different labels.  The network has some ten thousand weights; it is trained once per job on
``TRAINING_PAGES`` labelled pages (see ``sample_pages``) and broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrate.llm.markup import Block, leaf_blocks
from viewrate.llm.sample_pages import Draw, labelled_page
from viewrate.llm.tables import read_corpus
from viewrate.llm.words import slices

PATHS, WORDS, UNITS = 128, 32, 16
WIDTH = PATHS + WORDS + 4
TRAINING_PAGES, EPOCHS, BATCH, STEP = 800, 12, 32, 0.01
#: Blocks that the network reads at once.
READ_BLOCKS = 40_000


@lru_cache(1 << 16)
def _slot(word: str, slots: int) -> int:
    return crc32(word.encode()) % slots


def vectors(blocks: list[Block]) -> np.ndarray:
    """One row per block."""
    rows = np.zeros((len(blocks), WIDTH), np.float32)
    for begin, slots, parts in ((0, PATHS, [b.path for b in blocks]), (PATHS, WORDS, [b.text.lower().split() for b in blocks])):
        size = np.array([len(p) for p in parts], int)
        slot = np.fromiter((_slot(w, slots) for w in chain.from_iterable(parts)), int, size.sum())
        counts = np.bincount(np.repeat(np.arange(len(blocks)), size) * slots + slot, minlength=len(blocks) * slots).reshape(-1, slots)
        rows[:, begin : begin + slots] = np.minimum(counts, 2) if not begin else counts / np.maximum(size, 1)[:, None]
    length = np.array([len(b.text) for b in blocks])
    rows[:, -4:] = np.stack([np.log1p(length) / 6, [b.linked for b in blocks], [b.text[-1] in ".!?" for b in blocks], np.ones(len(blocks))], axis=1)
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pages as one array (step, page, width), which steps are real, and each step's mirror image."""
    size = np.array([len(p) for p in pages])
    x = np.zeros((size.max(), len(pages), pages[0].shape[1]), np.float32)
    for i, page in enumerate(pages):
        x[: len(page), i] = page
    step = np.arange(size.max())[:, None]
    return x, (step < size)[:, :, None], np.where(step < size, size - 1 - step, step)


def _read(x: np.ndarray, w: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States of an LSTM that reads ``x`` forwards; ``keep`` gathers what the backward pass needs."""
    gates = x @ w[: x.shape[2]]
    h = c = np.zeros((x.shape[1], UNITS), np.float32)
    states = np.empty((*x.shape[:2], UNITS), np.float32)
    for t in range(len(x)):
        z = gates[t] + h @ w[x.shape[2] :]
        ifo, g = _sigmoid(z[:, : 3 * UNITS]), np.tanh(z[:, 3 * UNITS :])
        i, f, o = np.split(ifo, 3, axis=1)
        if keep is not None:
            keep.append((h, c, i, f, o, g))
        c = f * c + i * g
        h = states[t] = o * np.tanh(c)
    return states


def _learn(x: np.ndarray, w: np.ndarray, keep: list, wanted: np.ndarray) -> np.ndarray:
    """Gradient of the weights, given the loss's gradient for every state."""
    slope = np.zeros_like(w)
    dh = dc = np.zeros((x.shape[1], UNITS), np.float32)
    dz_all = np.empty((*x.shape[:2], 4 * UNITS), np.float32)
    for t in range(len(x) - 1, -1, -1):
        h, c, i, f, o, g = keep[t]
        after = np.tanh(f * c + i * g)
        dh = dh + wanted[t]
        dc = dc + dh * o * (1 - after**2)
        dz = dz_all[t] = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * after * o * (1 - o), dc * i * (1 - g**2)], axis=1)
        slope[x.shape[2] :] += h.T @ dz
        dh, dc = dz @ w[x.shape[2] :].T, dc * f
    slope[: x.shape[2]] = np.einsum("tbi,tbj->ij", x, dz_all, optimize=True)
    return slope


def _mirrored(x: np.ndarray, mirror: np.ndarray) -> np.ndarray:
    return np.take_along_axis(x, mirror[:, :, None], axis=0)


def _scores(x: np.ndarray, mirror: np.ndarray, weights: list[np.ndarray]) -> np.ndarray:
    ahead, back, out = weights
    states = np.concatenate([_read(x, ahead), _mirrored(_read(_mirrored(x, mirror), back), mirror)], axis=2)
    return states @ out[:-1] + out[-1]


@cache
def trained(seed: int = 7, pages: int = TRAINING_PAGES) -> list[np.ndarray]:
    """Weights of both readers and the output, by Adam on the log loss of every block."""
    draw, noise = Draw(seed), np.random.default_rng(seed)
    weights = [noise.normal(0, 0.1, (WIDTH + UNITS, 4 * UNITS)).astype(np.float32) for _ in range(2)] + [noise.normal(0, 0.1, 2 * UNITS + 1).astype(np.float32)]
    mean, square, turn = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    sample = [(vectors(b), np.array(y, np.float32)[:, None]) for b, y in (labelled_page(draw) for _ in range(pages))]
    for epoch in range(EPOCHS):
        draw.shuffle(sample)
        for a in range(0, pages, BATCH):
            part = sorted(sample[a : a + BATCH], key=lambda p: len(p[0]))
            x, real, mirror = _padded([p[0] for p in part])
            y = _padded([p[1] for p in part])[0][:, :, 0]
            kept: tuple[list, list] = ([], [])
            turned = _mirrored(x, mirror)
            ahead, back = _read(x, weights[0], kept[0]), _mirrored(_read(turned, weights[1], kept[1]), mirror)
            states = np.concatenate([ahead, back], axis=2)
            miss = (_sigmoid(states @ weights[2][:-1] + weights[2][-1]) - y) * real[:, :, 0] / real.sum()
            wanted = miss[:, :, None] * weights[2][:-1]
            slopes = [
                _learn(x, weights[0], kept[0], wanted[:, :, :UNITS]), _learn(turned, weights[1], kept[1], _mirrored(wanted[:, :, UNITS:], mirror)),
                np.append(np.einsum("tb,tbi->i", miss, states), miss.sum())]
            turn += 1
            for i, slope in enumerate(slopes):
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                square[i] = 0.99 * square[i] + 0.01 * slope**2
                rate = STEP * (1 - epoch / EPOCHS)
                weights[i] = (weights[i] - rate * (mean[i] / (1 - 0.9**turn)) / (np.sqrt(square[i] / (1 - 0.99**turn)) + 1e-8)).astype(np.float32)
    return weights


def article_blocks(pages: list[list[Block]], weights: list[np.ndarray]) -> list[np.ndarray]:
    """For each page, which of its blocks are article text."""
    found = [np.zeros(0, bool)] * len(pages)
    order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
    while order:
        n = 1
        while n < len(order) and (n + 1) * len(pages[order[-n - 1]]) <= READ_BLOCKS and (n + 1) * len(pages[order[-1]]) <= READ_BLOCKS:
            n += 1
        group, order = order[-n:], order[:-n]
        rows = vectors([b for i in group for b in pages[i]])
        ends = np.cumsum([len(pages[i]) for i in group])
        x, _, mirror = _padded(np.split(rows, ends[:-1]))
        scores = _scores(x, mirror, weights)
        for at, i in enumerate(group):
            found[i] = scores[: len(pages[i]), at] > 0
    return found


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page.

    ``text`` joins the article's blocks by an empty line; it is empty for a null or empty page and for
    one without an article.  Repeated rows are read each, other columns are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(trained())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                blocks = [leaf_blocks(h) if h else [] for h in part["html"].to_pylist()]
                texts = ["\n\n".join(b.text for b, use in zip(p, keep, strict=True) if use) for p, keep in zip(blocks, article_blocks(blocks, shared.value), strict=True)]
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts), pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of the pages table."""
    return main_text(read_corpus(spark, tables_dir, "pages"))
