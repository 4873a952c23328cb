"""Search for passages of benchmark items in documents, also with words changed.

The distance is the number of words to insert, delete or replace. Windows of a
document and of the items are embedded by random walks, which read a window from
left to right and repeat or advance at each step as the current word's hash
says. Two windows at a small edit distance then agree in most steps, so they can
be looked up by a few steps picked at random. Repeating that with other walks
finds almost all of them; what is found is compared word by word.

Documents are cut into windows at a stride, items at every word. A window is so
much shorter than an item that one of the document's windows always lies within
a passage.

Items of a few words, or in a script without blanks, leave no room for edits. They
are searched for as they are written.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.llm import runs, words

#: Items in a class are at most this much longer than its shortest.
CLASS = 1.25
#: Steps picked from a walk for one key.
PICKED = 4
#: a-z for A-Z, and a space for every blank.
LOWER = bytes.maketrans(b"\t\n\x0b\x0c\r" + string.ascii_uppercase.encode(), b"     " + string.ascii_lowercase.encode())
#: Words of benchmark items searched for in one pass over the documents.
BLOCK_WORDS = 200_000


@dataclass
class Walk:
    """One random walk over windows of `width` words, and the steps that make its key."""

    seed: np.uint64
    width: int
    steps: list[int]

    def keys(self, tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """A key for the window of `tokens` at each of `starts`."""
        at = starts.copy()
        ends = starts + self.width
        key = np.full(len(starts), self.seed)
        for step in range(self.steps[-1] + 1):
            inside = at < ends
            here = tokens[np.minimum(at, len(tokens) - 1)]
            if step in self.steps:
                key = words.mixed(key * words.JOIN + np.where(inside, here, np.uint64(0)))
            # The top bit of a product with an odd number that differs from step to step.
            at += inside & ((here ^ self.seed) * (words.BASE + np.uint64(2 * step)) >> np.uint64(63)).astype(bool)
        return key


def walks(width: int, edits: int, recall: float) -> list[Walk]:
    """As many walks over windows of `width` words as find one with `edits` edits at the given probability.

    An edit costs a walk about two steps before it is in line again.
    """
    length = 2 * width
    agree = max(0.2, 1 - 3 * edits / length) ** PICKED
    count = max(2, math.ceil(math.log(1 - recall) / math.log(1 - min(agree, 0.99))))
    random = np.random.default_rng(width)
    picked = [sorted(random.choice(length, min(PICKED, length), replace=False).tolist()) for _ in range(count)]
    return [Walk(np.uint64(random.integers(1 << 63)), width, steps) for steps in picked]


def edit_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """The fewest edits between `item` and any run of words of `text`, and where that run starts and ends."""
    places = np.arange(len(text) + 1)
    cost, begin = np.zeros(len(text) + 1, np.int64), places.copy()
    for i, word in enumerate(item):
        replaced = cost[:-1] + (text != word)
        dropped = cost[1:] + 1
        best = np.append(i + 1, np.minimum(replaced, dropped))
        source = np.append(0, np.where(replaced <= dropped, begin[:-1], begin[1:]))
        # Inserted words: the smallest cost to the left, one more for each step from there.
        lowest = np.minimum.accumulate((best - places) * (len(text) + 2) - places)
        origin = -lowest % (len(text) + 2)
        cost, begin = best[origin] + places - origin, source[origin]
    end = int(cost.argmin())
    return int(cost[end]), int(begin[end]), end


class Items:
    """Benchmark items, prepared for the search."""

    def __init__(self, ids: list[int], tokens: list[np.ndarray], edits: float, recall: float):
        self.ids, self.tokens, self.edits = ids, tokens, edits
        self.distinct = [set(t.tolist()) for t in tokens]
        # One bit for each bigram of an item, by the first bits of its hash.
        self.seen = np.zeros(1 << 24, bool)
        self.seen[np.concatenate([words.ngram_hashes(t, 2) for t in tokens]) >> np.uint64(40)] = True
        grouped = defaultdict(list)
        for number, t in enumerate(tokens):
            grouped[math.floor(math.log(len(t), CLASS) + 1e-9)].append(number)
        self.classes = []
        for number, members in grouped.items():
            shortest = min(len(tokens[m]) for m in members)
            allowed = math.floor(edits * max(len(tokens[m]) for m in members))
            width = max(1, math.ceil(0.8 * (shortest - allowed)))
            lists = [np.arange(len(tokens[m]) - width + 1) for m in members]
            owner = np.repeat(members, [len(x) for x in lists])
            offset = np.concatenate(lists)
            joined = np.concatenate([tokens[m] for m in members])
            begins = np.cumsum([0, *[len(tokens[m]) for m in members]])[:-1]
            starts = np.repeat(begins, [len(x) for x in lists]) + offset
            tables = []
            for walk in walks(width, allowed, recall):
                keys = walk.keys(joined, starts)
                order = np.argsort(keys, kind="stable")
                tables.append((walk, keys[order], owner[order], offset[order]))
            self.classes.append((width, shortest - allowed - width + 1, allowed, tables))

    def find(self, documents: list[np.ndarray]) -> list[tuple[int, int, int, int, int]]:
        """(document, item, distance, first word, end) of every item found in each of `documents`."""
        lengths = np.array([len(d) for d in documents], np.int64)
        tokens = np.concatenate([*documents, np.zeros(1, np.uint64)])
        begins = np.cumsum(lengths) - lengths
        document = np.repeat(np.arange(len(documents)), lengths)
        place = np.arange(len(document)) - begins[document]
        left = lengths[document] - place
        known = self.seen[words.ngram_hashes(tokens, 2) >> np.uint64(40)]
        sums = np.append(0, np.cumsum(known))
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for width, stride, allowed, tables in self.classes:
            starts = np.flatnonzero((place % stride == 0) & (left >= width))
            # Each edit breaks two bigrams at most; a window with fewer known ones lies in no passage.
            starts = starts[sums[starts + width - 1] - sums[starts] >= width - 1 - 2 * allowed]
            tried = set()
            for walk, keys, owner, offset in tables if len(starts) else ():
                found = walk.keys(tokens, starts)
                low, high = np.searchsorted(keys, found), np.searchsorted(keys, found, "right")
                counts = high - low
                hits = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                at = np.repeat(starts, counts)
                tried.update(zip(document[at].tolist(), owner[hits].tolist(), (place[at] - offset[hits]).tolist(), strict=True))
            for number, owned, at in sorted(tried):
                item, key = self.tokens[owned], (number, owned)
                limit = math.floor(self.edits * len(item))
                first = max(0, at - limit)
                text = documents[number][first : max(0, at) + len(item) + limit]
                if best.get(key, (1,))[0] == 0 or len(self.distinct[owned].difference(text.tolist())) > limit:
                    continue
                distance, begin, end = edit_distance(item, text)
                now = (distance, first + begin, first + end)
                if distance <= limit and now < best.get(key, (limit + 1, 0, 0)):
                    best[key] = now
        return [(number, self.ids[owned], *v) for (number, owned), v in sorted(best.items())]


def plain(text: str) -> str:
    """`text` with A-Z in lower case and one blank between words."""
    lower = text.encode("utf-8", "surrogatepass").translate(LOWER).decode("utf-8", "surrogatepass")
    return " ".join(word for word in lower.split(" ") if word)


def cuts_word(text: str, at: int) -> bool:
    """Whether a word goes on across place `at`. Scripts without capitals may have no blanks, so theirs never does."""
    return 0 < at < len(text) and all(c.isdigit() or c.lower() != c.upper() for c in text[at - 1 : at + 1])


class ShortItems:
    """Items that are searched for as they are written."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = defaultdict(list)
        for number, text in items:
            self.items[plain(text)].append(number)
        self.automaton = ahocorasick.Automaton()
        for text in self.items:
            self.automaton.add_word(text, text)
        self.automaton.make_automaton()

    def find(self, texts: list[str | None]) -> list[tuple[int, int, int, int, int]]:
        """The same as `Items.find`, for the first place of each item."""
        found = []
        for number, text in enumerate(texts):
            text, seen = plain(text or ""), set()
            for last, item in self.automaton.iter(text):
                start = last + 1 - len(item)
                if item not in seen and not cuts_word(text, start) and not cuts_word(text, last + 1):
                    seen.add(item)
                    first = text.count(" ", 0, start)
                    found += [(number, i, 0, first, first + item.count(" ") + 1) for i in self.items[item]]
        return found


class Block:
    """Benchmark items searched for in one pass, each in the way that suits its length."""

    def __init__(self, items: list[tuple[int, str]], edits: float, recall: float, min_words: int):
        tokens = [words.word_hashes(t) for _, t in items]
        whole = [i for i, t in enumerate(tokens) if len(t) >= min_words]
        short = [item for item, t in zip(items, tokens, strict=True) if len(t) < min_words]
        self.items = Items([items[i][0] for i in whole], [tokens[i] for i in whole], edits, recall) if whole else None
        self.short = ShortItems(short) if short else None

    def find(self, texts: list[str | None]) -> list[tuple[int, int, int, int, int]]:
        """(text, item, distance, first word, end) of every item found in each of `texts`."""
        found = self.items.find([words.word_hashes(t) for t in texts]) if self.items else []
        return found + (self.short.find(texts) if self.short else [])


def blocks(benchmark: DataFrame, min_words: int, min_chars: int = 1) -> Iterator[list[tuple[int, str]]]:
    """The items of at least `min_words` words or `min_chars` characters, in blocks of at most BLOCK_WORDS words (or one longer item)."""
    block, held = [], 0
    for row in benchmark.select("item_id", "text").dropna().distinct().toLocalIterator():
        size = len(words.word_hashes(row.text))
        if not size or (size < min_words and len(plain(row.text)) < min_chars):
            continue
        if block and held + size > BLOCK_WORDS:
            yield block
            block, held = [], 0
        block.append((row.item_id, row.text))
        held += size
    if block:
        yield block


def without_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    edits: float = 0.15,
    recall: float = 0.98,
    min_words: int = 5,
    min_chars: int = 20,
    text_col: str = "text",
) -> DataFrame:
    """The rows of `docs`, with all their columns, in which `benchmark_passages` finds no item.

    Items of fewer than `min_words` words and `min_chars` characters, such as a bare
    "yes", occur in many texts by chance and drop none.
    """
    text = docs.columns.index(text_col)

    def clean(block: list[tuple[int, str]]):
        def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = Block(block, edits, recall, min_words)
            for piece in runs.pieces(batches, text):
                found = {number for number, *_ in items.find(piece.column(text).to_pylist())}
                yield piece.filter(pa.array([i not in found for i in range(piece.num_rows)], pa.bool_()))

        return rest

    for block in blocks(benchmark, min_words, min_chars):
        docs = docs.mapInArrow(clean(block), docs.schema)
    return docs


def benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    edits: float = 0.15,
    recall: float = 0.98,
    min_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The benchmark items that occur in `docs`, one row per document and item.

    `benchmark` has `item_id` and `text`. An item occurs where a run of the
    document's words turns into all of the item's words by at most `edits` times
    as many edits; words are compared with A-Z in lower case. Returns `doc_id`,
    `item_id`, `edits`, and `first_word` and `end_word` of one of the runs with the
    fewest edits. Unchanged passages are always found, changed ones with a
    probability of about `recall`.

    Items of fewer than `min_words` words are found where they are written the same,
    apart from A-Z and blanks, and cut no word. Null texts and items have no words.
    Repeated documents are found each, and with no items, or no documents, there are
    no rows. The documents are never shuffled. The items go to every task, in blocks
    of at most BLOCK_WORDS words (or one longer item), each of which takes a pass over
    the documents and is written before the next one is read.
    """
    docs = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    schema = "doc_id long, item_id long, edits long, first_word long, end_word long"

    def search(block: list[tuple[int, str]]) -> DataFrame:
        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = Block(block, edits, recall, min_words)
            for ids, texts in runs.slices(batches):
                rows = [(ids[number], *rest) for number, *rest in items.find(texts)]
                columns = zip(*rows, strict=True) if rows else [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "edits", "first_word", "end_word"]
                )

        return docs.mapInArrow(found, schema)

    result = docs.sparkSession.createDataFrame([], schema)
    for block in blocks(benchmark, min_words):
        result = result.unionByName(runs.stored(search(block)))
    return result
