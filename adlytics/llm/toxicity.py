"""Toxicity of documents, also where insults are spelled to escape a word list.

Words with digits, symbols, separators or repeated letters anywhere are read as a
noisy copy of a plain word. A character language model, counted over the whole
corpus, picks the likeliest plain spelling. Documents are scored by a boosted
list of word beginnings and words.
"""

from __future__ import annotations

import functools
import heapq
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.llm import runs

#: Letters that a character may stand for.
DISGUISES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
    "*": "abcdefghijklmnopqrstuvwxyz",
}
#: Characters that may stand between letters for nothing.
SEPARATORS = ".-_*~'"
#: Cost of reading a character as a letter, of dropping a separator, and of dropping a repeated letter.
DISGUISED, SEPARATED, REPEATED = 1.0, 0.5, 0.5
#: Words among single letters have at most so many letters; each after the second lets a reading cost so much more than the cheapest.
LETTERS, MARGIN = 24, 2.0
CLASSES = 64
FEATURES = 1 << 20
SPACED = re.compile(r"(?<!\S)\S(?:[ .\-_*]\S){2,}(?!\S)")
NOISY = re.compile(r"[\W\d_]|(.)\1")
#: More than three of one character in a row say no more than three do.
STRETCHED = re.compile(r"(.)\1{3,}", re.DOTALL)
EDGES = "\"'.,;:?()[]{}<>«»“”„¿¡"


def letter_class(code):
    """1 to 26 for a-z, 0 for a word's end, and one of the other classes for any other letter."""
    return np.where((code >= 97) & (code <= 122), code - 96, 27 + code % (CLASSES - 27))


def trigram_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often each letter follows each two letters in the words of all texts."""
    size = CLASSES**3

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for (texts,) in runs.slices(batches, text=0):
            text = " " + "  ".join(t for t in texts if t).lower() + "  "
            codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
            letter = (codes > 127) | ((codes >= 97) & (codes <= 122))
            classes = np.where(letter, letter_class(codes), 0).astype(np.int32)
            grams = (classes[:-2] * CLASSES + classes[1:-1]) * CLASSES + classes[2:]
            held += np.bincount(grams, minlength=size)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], ["gram", "seen"])

    rows = (
        docs.select(F.col(f"`{text_col}`").alias("text"))
        .mapInArrow(count, "gram long, seen long")
        .groupBy("gram")
        .agg(F.sum("seen").alias("seen"))
        .toPandas()
    )
    counts = np.zeros(size)
    counts[rows["gram"].to_numpy(np.int64)] = rows["seen"]
    return counts.reshape(CLASSES, CLASSES, CLASSES)


def letter_costs(counts: np.ndarray) -> np.ndarray:
    """The negative log probability of each letter after each two."""
    return -np.log((counts + 0.1) / (counts + 0.1).sum(axis=2, keepdims=True))


@functools.cache
def readings(char: str) -> list[tuple[str, int, float]]:
    """(letter, its class, cost) of all that a character may stand for; no letter if it may stand for nothing."""
    letters = {char: 0.0} if char.isalpha() else dict.fromkeys(DISGUISES.get(char, ""), DISGUISED)
    found = [(letter, int(letter_class(ord(letter))), cost) for letter, cost in letters.items()]
    return found + [("", 0, SEPARATED)] * (char in SEPARATORS or not found)


def restored(word: str, costs: np.ndarray | list, repeats: bool = True) -> str:
    """The likeliest plain spelling of a word in lower case."""
    return cheapest(word, costs, repeats)[1]


def cheapest(word: str, costs: np.ndarray | list, repeats: bool = True) -> tuple[float, str]:
    """The cheapest path through a word's possible letters: its cost and its letters.

    With `repeats`, a letter may be a repetition of the one before it and stand for nothing.
    """
    word = STRETCHED.sub(r"\1\1\1", word)
    # A state is how many characters are read, the classes of the last two letters, and the last letter.
    state = (0, 0, 0, "")
    reached, before, waiting = {state: 0.0}, {}, [(0.0, state)]
    while True:
        cost, state = heapq.heappop(waiting)
        at, a, b, last = state
        if at > len(word):
            break
        if cost > reached[state]:
            continue
        follow, steps = costs[a][b], []
        if at == len(word):
            steps.append((cost + follow[0], (at + 1, b, 0, ""), ""))
        else:
            for letter, c, extra in readings(word[at]):
                if letter:
                    steps.append((cost + extra + follow[c], (at + 1, b, c, letter), letter))
                if not letter or (repeats and letter == last):
                    steps.append((cost + (REPEATED if letter else extra), (at + 1, a, b, last), ""))
        for total, after, letter in steps:
            if total < reached.get(after, np.inf):
                reached[after], before[after] = total, (state, letter)
                heapq.heappush(waiting, (total, after))
    letters = []
    while state in before:
        state, letter = before[state]
        letters.append(letter)
    return cost, "".join(reversed(letters))


def words_within(letters: str, costs: np.ndarray | list) -> set[str]:
    """The words that letters without any word ends may be made of.

    Every way to divide the letters costs what the language model says of its
    words. Three letters in a row say little about where words end, so words of dearer
    ways count too: the longer a word, the less likely it is there by chance, and the
    more its way may cost.
    """
    size = len(letters)
    found = []
    reached, left = [0.0] + [np.inf] * size, [np.inf] * size + [0.0]
    for start in range(size):
        for end in range(start + 1, min(size, start + LETTERS) + 1):
            cost, _ = cheapest(letters[start:end], costs)
            reached[end] = min(reached[end], reached[start] + cost)
            found.append((start, end, cost))
    for start, end, cost in reversed(found):
        left[start] = min(left[start], cost + left[end])
    return {
        letters[start:end]
        for start, end, cost in found
        if reached[start] + cost + left[end] <= left[0] + MARGIN * max(0, end - start - 2) + 1e-6
    }


class Reader:
    """Finds the features of texts, and remembers those of words."""

    def __init__(self, costs: np.ndarray, remembered: int = 300_000):
        self.costs, self.remembered = costs.tolist(), remembered
        self.known: dict[str, tuple[int, ...]] = {}

    def word(self, word: str) -> tuple[int, ...]:
        """Hashes of the word and of its first four, five and six letters, as it stands and restored.

        A disguised word is restored with and without its repeated letters: two signs
        may hide a double letter. Plain numbers are no disguise.
        """
        if (found := self.known.get(word)) is None:
            plain = word.strip(EDGES)
            forms = {plain}
            if NOISY.search(plain) and (any(map(str.isalpha, plain)) or not any(map(str.isdigit, plain))):
                forms.add(restored(plain, self.costs))
                if not plain.isalpha():
                    forms.add(restored(plain, self.costs, repeats=False))
            parts = {p for f in forms if len(f) > 2 for p in (f + " ", f[:4], f[:5], f[:6])}
            found = tuple({zlib.crc32(p.encode("utf-8", "surrogatepass")) % FEATURES for p in parts})
            if len(self.known) >= self.remembered:
                self.known.clear()
            self.known[word] = found
        return found

    def text(self, text: str | None) -> set[int]:
        """The features of all words of a text, and of letters with spaces between them read as one word and as several."""
        text = (text or "").lower()
        words = set(text.split())
        for match in SPACED.finditer(text):
            letters = STRETCHED.sub(r"\1\1\1", match[0][::2])
            words.add(letters)
            if any(map(str.isalpha, letters)):
                words |= words_within(letters, self.costs)
        return set().union(*map(self.word, words))


def fitted(documents: list[np.ndarray], labels: np.ndarray, rounds: int = 150, smooth: float = 0.5) -> dict[int, float]:
    """Weights of the features that tell labels apart; feature -1 holds for every document.

    Each round weighs documents by how wrong they still are and adds the
    feature whose presence speaks most for label 1, so features that merely come
    along with one already chosen gain nothing. No feature speaks for label 0:
    a long harmless text doesn't excuse an insult in it.
    """
    number = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    features, signs = np.concatenate(documents), np.where(labels == 1, 1.0, -1.0)
    order = np.argsort(features, kind="stable")
    features, number = features[order], number[order]
    first = np.flatnonzero(np.append(True, features[1:] != features[:-1]))
    ends = np.append(first[1:], len(features))
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    model = {-1: 0.5 * float(np.log(share / (1 - share)))}
    margin = np.full(len(labels), model[-1])
    for _ in range(rounds):
        weights = np.exp(-signs * margin)
        unit = smooth * weights.mean()
        good = np.add.reduceat((weights * (signs > 0))[number], first) + unit
        bad = np.add.reduceat((weights * (signs < 0))[number], first) + unit
        gain = np.where(good > bad, (np.sqrt(good) - np.sqrt(bad)) ** 2, 0)
        best = int(gain.argmax())
        if gain[best] < 2 * unit:
            break
        step = 0.5 * float(np.log(good[best] / bad[best]))
        name = int(features[first[best]])
        model[name] = model.get(name, 0.0) + step
        margin[number[first[best] : ends[best]]] += step
    return model


def learn(examples: DataFrame, costs: np.ndarray, most: int = 8000) -> dict[int, float]:
    """A model from `doc_id`, `text` and `toxic` (0 or 1) of at most `most` examples.

    Takes the examples whose ids have the smallest hashes. Only their features
    reach the caller. Rows without a label are left out; without examples of
    both labels the model knows only how common each is.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(costs)
        for labels, texts in runs.slices(batches):
            found = [np.fromiter(reader.text(t), np.int32).tobytes() for t in texts]
            yield pa.RecordBatch.from_arrays([pa.array(labels, pa.int64()), pa.array(found, pa.binary())], ["toxic", "features"])

    labelled = examples.where("toxic is not null")
    chosen = labelled.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = (
        labelled.join(F.broadcast(chosen), "doc_id", "left_semi")
        .select(F.col("toxic").cast("long"), "text")
        .mapInArrow(read, "toxic long, features binary")
        .collect()
    )
    labels = np.array([r.toxic for r in rows], np.int64)
    if not len(rows) or labels.min() == labels.max() or not any(r.features for r in rows):
        share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(rows) else 0.01
        return {-1: 0.5 * float(np.log(share / (1 - share)))}
    return fitted([np.frombuffer(r.features, np.int32) for r in rows], labels)


def score_toxicity(
    docs: DataFrame, costs: np.ndarray, model: dict[int, float], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """For every row of `docs` its `doc_id` and `score`, the probability that its whole text is toxic.

    Null and empty texts get the score of a text without any telling word.
    Repeated rows come back repeated, and an empty table gives no rows.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, telling = Reader(costs), frozenset(model)
        for ids, texts in runs.slices(batches):
            margins = [model[-1] + sum(model[f] for f in telling & reader.text(t)) for t in texts]
            scores = 1 / (1 + np.exp(-2 * np.array(margins)))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text")).mapInArrow(
        score, "doc_id long, score double"
    )
