"""Main text of web pages by a recurrent network that labels every block.

A page is read as the sequence of its text blocks.  Each block is a vector: the
hashed tags and class words above it, its hashed words, and how long and how linked
it is.  A bidirectional LSTM in numpy passes over the sequence both ways, so that
each block is judged with the whole page in view, and the blocks that it takes for
main text are kept as they are.

The network is trained when a job starts, on invented pages whose sentences come
from a bounded sample of the given ones.  Their layouts are drawn from the ways in
which pages mark menus, adverts, comments and the like, so every label is known.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroframe.llm.blocks import Block, invented_page, read_blocks

PATH_SIZE, WORD_SIZE, HIDDEN = 256, 24, 32
INPUTS = PATH_SIZE + WORD_SIZE + 3


@lru_cache(maxsize=200_000)
def _hashed(word: str, size: int) -> np.ndarray:
    """A fixed vector of signs for a word."""
    digest = hashlib.blake2b(word.encode("utf-8", "surrogatepass"), digest_size=size // 8).digest()
    return 2 * np.unpackbits(np.frombuffer(digest, np.uint8)).astype(np.float32) - 1


@lru_cache(maxsize=50_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    return sum((_hashed(word, PATH_SIZE) for word in set(path)), np.zeros(PATH_SIZE, np.float32)) / 3


def _block_vector(block: Block) -> np.ndarray:
    words = block.text.lower().split()
    times = Counter(words)
    mean = np.array(list(times.values()), np.float32) @ np.array([_hashed(word, WORD_SIZE) for word in times]) / len(words)
    shape = [np.log1p(len(words)) / 3, block.linked / max(len(block.text), 1), float(block.text[-1] in ".!?")]
    return np.concatenate([_path_vector(block.path), mean, np.asarray(shape, np.float32)])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class BlockLabeller:
    """A bidirectional LSTM with one output per block."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.weights: dict[str, np.ndarray] = {}
        for way in ("ahead", "back"):
            self.weights[f"{way}_in"] = rng.normal(0, INPUTS**-0.5, (INPUTS, 4 * HIDDEN))
            self.weights[f"{way}_state"] = rng.normal(0, HIDDEN**-0.5, (HIDDEN, 4 * HIDDEN))
            self.weights[f"{way}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)
            self.weights[f"{way}_out"] = rng.normal(0, HIDDEN**-0.5, (HIDDEN, 1))
        self.weights["bias"] = np.zeros(1)
        self.weights = {name: value.astype(np.float32) for name, value in self.weights.items()}

    def _pass(self, way: str, x: np.ndarray) -> tuple[np.ndarray, list]:
        """Run one direction over x (time, page, input); the hidden states and what learning needs."""
        given = x @ self.weights[f"{way}_in"] + self.weights[f"{way}_bias"]
        hidden = cell = np.zeros((x.shape[1], HIDDEN), np.float32)
        states, steps = np.empty((*x.shape[:2], HIDDEN), np.float32), []
        for t, row in enumerate(given):
            gates = row + hidden @ self.weights[f"{way}_state"]
            take, keep, show = np.split(_sigmoid(gates[:, :3 * HIDDEN]), 3, axis=1)
            new, before, last = np.tanh(gates[:, 3 * HIDDEN:]), cell, hidden
            cell = keep * before + take * new
            shown = np.tanh(cell)
            states[t] = hidden = show * shown
            steps.append((take, keep, show, new, before, last, shown))
        return states, steps

    def _learn(self, way: str, x: np.ndarray, steps: list, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of one direction from those of its hidden states."""
        gates = np.empty((*x.shape[:2], 4 * HIDDEN), np.float32)
        state = np.zeros_like(self.weights[f"{way}_state"])
        to_hidden = to_cell = np.zeros((x.shape[1], HIDDEN), np.float32)
        for t in range(len(steps) - 1, -1, -1):
            take, keep, show, new, before, last, shown = steps[t]
            to_hidden = to_hidden + wanted[t]
            to_cell = to_cell + to_hidden * show * (1 - shown**2)
            gates[t] = np.concatenate([to_cell * new * take * (1 - take), to_cell * before * keep * (1 - keep),
                                       to_hidden * shown * show * (1 - show), to_cell * take * (1 - new**2)], axis=1)
            state += last.T @ gates[t]
            to_hidden, to_cell = gates[t] @ self.weights[f"{way}_state"].T, to_cell * keep
        flat = gates.reshape(-1, 4 * HIDDEN)
        return {f"{way}_in": x.reshape(-1, INPUTS).T @ flat, f"{way}_state": state, f"{way}_bias": flat.sum(axis=0)}

    @staticmethod
    def _laid_out(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pages side by side, padded at the end; the same turned round; and each place's turned one."""
        longest = max(map(len, pages))
        x = np.zeros((longest, len(pages), INPUTS), np.float32)
        turn = np.tile(np.arange(longest)[:, None], (1, len(pages)))
        for i, page in enumerate(pages):
            x[:len(page), i] = page
            turn[:len(page), i] = np.arange(len(page))[::-1]
        return x, np.take_along_axis(x, turn[:, :, None], axis=0), turn

    def train_step(self, pages: list[np.ndarray], labels: list[np.ndarray]) -> dict[str, np.ndarray]:
        """Gradients of the log loss over a few pages."""
        x, turned, turn = self._laid_out(pages)
        (ahead, a_steps), (back, b_steps) = self._pass("ahead", x), self._pass("back", turned)
        back = np.take_along_axis(back, turn[:, :, None], axis=0)
        score = (ahead @ self.weights["ahead_out"] + back @ self.weights["back_out"] + self.weights["bias"])[:, :, 0]
        error = np.zeros_like(score)
        for i, label in enumerate(labels):
            error[:len(label), i] = (_sigmoid(score[:len(label), i]) - label) / len(pages)
        found = {"bias": error.sum(keepdims=True)[0]}
        found["ahead_out"] = np.einsum("tbh,tb->h", ahead, error)[:, None]
        found["back_out"] = np.einsum("tbh,tb->h", back, error)[:, None]
        found |= self._learn("ahead", x, a_steps, error[:, :, None] * self.weights["ahead_out"][:, 0])
        to_back = np.take_along_axis(error[:, :, None] * self.weights["back_out"][:, 0], turn[:, :, None], axis=0)
        return found | self._learn("back", turned, b_steps, to_back)

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int, batch: int = 32, rate: float = 0.015) -> None:
        """Adam, with a rate that falls to zero."""
        rng = np.random.default_rng(3)
        first = {name: np.zeros_like(w) for name, w in self.weights.items()}
        second = {name: np.zeros_like(w) for name, w in self.weights.items()}
        steps, total = 0, epochs * -(-len(pages) // batch)
        for _ in range(epochs):
            order = rng.permutation(len(pages))
            for i in range(0, len(order), batch):
                own = order[i:i + batch]
                slopes = self.train_step([pages[k] for k in own], [labels[k] for k in own])
                steps += 1
                for name, slope in slopes.items():
                    slope = np.clip(slope, -5, 5)
                    first[name] = 0.9 * first[name] + 0.1 * slope
                    second[name] = 0.99 * second[name] + 0.01 * slope**2
                    step = first[name] / (1 - 0.9**steps) / (np.sqrt(second[name] / (1 - 0.99**steps)) + 1e-8)
                    self.weights[name] -= (rate * (1 - steps / (total + 1)) * step).astype(np.float32)

    def predict(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Which blocks of each page are main text."""
        x, turned, turn = self._laid_out(pages)
        back = np.take_along_axis(self._pass("back", turned)[0], turn[:, :, None], axis=0)
        score = self._pass("ahead", x)[0] @ self.weights["ahead_out"] + back @ self.weights["back_out"] + self.weights["bias"]
        return [score[:len(page), i, 0] > 0 for i, page in enumerate(pages)]


def _invented_sentences(rng: np.random.Generator, count: int = 300) -> list[str]:
    """Sentences of random letters, so that the network can't go by known words alone."""
    word = lambda: "".join(rng.choice(list("aeioulnrstdmpchg"), rng.integers(1, 10)))
    return [" ".join(word() for _ in range(rng.integers(1, 14))).capitalize() + "." for _ in range(count)]


def train_labeller(sentences: list[str], pages: int = 2000, epochs: int = 8, seed: int = 11) -> BlockLabeller:
    """Train on ``pages`` invented pages made of ``sentences`` and some of random letters."""
    rng = np.random.default_rng(seed)
    sentences = [*sentences, *_invented_sentences(rng)]
    examples = []
    for _ in range(pages):
        html, labels = invented_page(sentences, rng)
        blocks = read_blocks(html)
        if len(blocks) == len(labels):  # not where a sentence was itself read as markup
            examples.append((np.array([_block_vector(b) for b in blocks]), np.array(labels, np.float32)))
    labeller = BlockLabeller()
    labeller.fit(*map(list, zip(*examples, strict=True)), epochs=epochs)
    return labeller


def extract(labeller: BlockLabeller, pages: list[str | None], at_once: int = 64) -> list[str]:
    """The main text of each page: its blocks joined by an empty line."""
    blocks = [read_blocks(page) for page in pages]
    out = [""] * len(pages)
    order = sorted((i for i, own in enumerate(blocks) if own), key=lambda i: len(blocks[i]))
    for start in range(0, len(order), at_once):
        own = order[start:start + at_once]
        for i, kept in zip(own, labeller.predict([np.array([_block_vector(b) for b in blocks[i]]) for i in own]), strict=True):
            out[i] = "\n\n".join(b.text for b, keep in zip(blocks[i], kept, strict=True) if keep)
    return out


def main_text(labeller: BlockLabeller, html: Column) -> Column:
    """The main text of whole pages; empty for null, for pages without text and where no block is main text."""
    def read(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield pd.Series(extract(labeller, batch.tolist()), dtype=object)

    return F.pandas_udf(read, "string")(html)


def _sentences(pages: list[str | None]) -> list[str]:
    """Sentences of the pages' blocks, without any that could be read as markup."""
    found = {s.strip() for page in pages for block in read_blocks(page) for s in block.text.split(". ")[:5]}
    return sorted(s for s in found if s and not set(s) & set("<>&"))


def fit_labeller(pages: DataFrame, html_column: str = "html", sample: int = 200) -> BlockLabeller:
    """Train in one task, with sentences from about ``sample`` pages spread over the input."""
    share = min(1.0, sample / max(pages.count(), 1))
    pick = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1_000_000))
    picked = (pages.select(F.col(html_column).alias("html"), pick.alias("pick"))
              .where(F.col("pick") < int(1_000_000 * share) + 1).select("html").repartition(1))

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = train_labeller(_sentences([page for batch in batches for page in batch["html"]])).weights
        yield pd.DataFrame({"name": list(weights), "shape": [list(w.shape) for w in weights.values()],
                            "numbers": [w.tobytes() for w in weights.values()]})

    labeller = BlockLabeller()
    for row in picked.mapInPandas(train, "name string, shape array<int>, numbers binary").collect():
        labeller.weights[row["name"]] = np.frombuffer(row["numbers"], np.float32).reshape(row["shape"])
    return labeller


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page of the pages table."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    labeller = fit_labeller(pages)
    text = main_text(labeller, F.col("html"))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
