"""Byte-pair encoding of whole tables with a given vocabulary, and back.

Works with vocabularies whose words end in a marked symbol (`</w>`), whose
texts are normalised to composed, lower-case characters with single spaces,
and whose words are letters, single digits, other characters, or English
contractions. The file is the JSON that the `tokenizers` library reads.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.llm import runs

#: Letters and digits that came with Unicode 16, which the `tokenizers` library knows and Python may not.
UNICODE_16 = (
    r"\u1C89-\u1C8A\uA7CB-\uA7CD\uA7DA-\uA7DC\U000105C0-\U000105F3\U00010D40-\U00010D85\U00010EC2-\U00010EC4"
    r"\U00011380-\U000113D3\U000116D0-\U000116E3\U00011BC0-\U00011BF9\U00013460-\U000143FA\U00016100-\U00016139"
    r"\U00016D40-\U00016D79\U00018CFF\U0001CCF0-\U0001CCF9\U0001E5D0-\U0001E5FA"
)
#: Capitals of Unicode 16 and 17 and their small letters.
CAPITALS = {0xA7CB: 0x264, 0xA7DC: 0x19B}
CAPITALS |= {c: c + 1 for c in (0x1C89, 0xA7CC, 0xA7CE, 0xA7D2, 0xA7D4, 0xA7DA)}
CAPITALS |= {c: c + 0x20 for c in range(0x10D50, 0x10D66)} | {c: c + 0x1B for c in range(0x16EA0, 0x16EB9)}


def newer_letters() -> str:
    """Letters and digits that `regex` knows and the library doesn't, as ranges for a character class."""
    unassigned = "".join(c for c in map(chr, range(0x110000)) if unicodedata.category(c) == "Cn")
    found = np.array([ord(c) for c in regex.findall(rf"(?V1)[[\p{{L}}\p{{N}}]--[{UNICODE_16}]]", unassigned)])
    ranges = np.split(found, np.flatnonzero(np.diff(found) > 1) + 1) if len(found) else []
    return "".join(f"\\U{r[0]:08X}-\\U{r[-1]:08X}" for r in ranges)


#: A code point that is never assigned stands for none.
NEWER = newer_letters() or r"\U0010FFFF"
WORDS = regex.compile(
    rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d|[\p{{L}}--[{NEWER}]]+|[\p{{N}}--[{NEWER}]]|[[^\p{{White_Space}}\p{{L}}\p{{N}}]||[{NEWER}]]+"
)
BLANKS = regex.compile(r"\p{White_Space}+")
NONE = np.iinfo(np.int64).max
#: Words whose ids a task remembers at a time.
REMEMBERED = 400_000
#: Words merged at a time, so that the arrays stay in the processor's cache.
MERGED = 20_000
#: Characters at which Python splits though they aren't white space.
CONTROLS = "\x1c\x1d\x1e\x1f"


def gathered(values: np.ndarray, starts: np.ndarray, which: np.ndarray) -> np.ndarray:
    """The ranges `which` of `values`, one after another; range i is from starts[i] to starts[i + 1]."""
    first = starts[which]
    counts = starts[which + 1] - first
    total = np.cumsum(counts)
    return values[np.repeat(first - total + counts, counts) + np.arange(total[-1] if len(total) else 0)]


def byte_characters() -> list[str]:
    """The printable character by which vocabularies write each byte.

    Printable Latin-1 bytes stand for themselves, the others follow from U+0100 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = n = len(self)
        return n


#: Starts a special token among the chunks of a text.
MARK = "S"


class Encoder:
    """Turns texts into token ids and ids into text."""

    def __init__(self, definition: str):
        loaded = json.loads(definition)
        vocabulary = loaded["model"]["vocab"]
        self.end = loaded["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in loaded["added_tokens"]}
        # Other chunks are in lower case, so none of them can look like one of these.
        self.marked = {MARK + s: i for s, i in self.special.items()}
        self.strings = {i: s for s, i in (vocabulary | self.special).items()}
        self.size = len(vocabulary)
        self.inner = np.array([vocabulary[c] for c in byte_characters()], np.int64)
        self.last = np.array([vocabulary[c + self.end] for c in byte_characters()], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in loaded["model"]["merges"]]
        pairs = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.forget()

    def forget(self) -> None:
        self.numbers = Numbers()
        self.ids, self.starts = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, or NONE if it never merges."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.ranks[at], NONE)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all `words` in one array, and the number of ids of each word.

        Each round merges, in all unfinished words at once, the pair of lowest
        rank; of overlapping ones the first, third and so on. Only pairs that a
        merge has changed are looked up again.
        """
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        flat = np.frombuffer(b"".join(raw), np.uint8)
        lengths = np.array([len(r) for r in raw], np.int64)
        symbols, word = self.inner[flat], np.repeat(np.arange(len(raw)), lengths)
        last = np.cumsum(lengths) - 1
        symbols[last] = self.last[flat[last]]
        ranks = np.append(self.look_up(symbols[:-1], symbols[1:]), NONE)
        ranks[last] = NONE
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(word))))
            over = best == NONE
            if over.any():
                done.append((word[over], symbols[over]))
                symbols, word, ranks, best = (x[~over] for x in (symbols, word, ranks, best))
            chosen = np.flatnonzero(ranks == best)
            if not len(chosen):
                break
            begins = np.append(True, np.diff(chosen) > 1)
            place = np.arange(len(chosen))
            chosen = chosen[(place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0]
            symbols[chosen] = self.merged[ranks[chosen]]
            ranks[chosen] = ranks[chosen + 1]
            stays = np.ones(len(symbols), bool)
            stays[chosen + 1] = False
            symbols, word, ranks = symbols[stays], word[stays], ranks[stays]
            chosen -= np.arange(len(chosen))
            changed = np.concatenate([chosen, chosen[chosen > 0] - 1])
            changed = changed[changed < len(word) - 1]
            changed = changed[word[changed] == word[changed + 1]]
            ranks[changed] = self.look_up(symbols[changed], symbols[changed + 1])
        word, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        return symbols[np.argsort(word, kind="stable")].astype(np.uint32), np.bincount(word, minlength=len(words))

    def chunks(self, text: str) -> list[str]:
        """`text` normalised and cut at white space; special tokens are chunks of their own."""
        if any(s in text for s in self.special):
            parts = self.splitter.split(text)
            return [c for i, p in enumerate(parts) for c in ([MARK + p] if i % 2 else self.chunks(p))]
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return BLANKS.split(text) if any(c in text for c in CONTROLS) else text.split()

    def learn(self, chunks: list[str]) -> None:
        """Remember the ids of new chunks; equal words of several chunks are merged once."""
        words = Numbers()
        found = [[] if c in self.marked else [words[w] for w in WORDS.findall(c.translate(CAPITALS))] for c in chunks]
        names, ids, counts = list(words), [], []
        for i in range(0, len(names), MERGED):
            some = self.merge(names[i : i + MERGED])
            ids.append(some[0])
            counts.append(some[1])
        for i, special in enumerate(s for s in self.marked if s in chunks):
            found[chunks.index(special)] = [len(names) + i]
            ids.append(np.array([self.marked[special]], np.uint32))
            counts.append(np.ones(1, np.int64))
        if ids:
            starts = np.append(0, np.cumsum(np.concatenate(counts)))
            order = np.fromiter((w for f in found for w in f), np.int64)
            self.ids = np.concatenate([self.ids, gathered(np.concatenate(ids), starts, order)])
            sizes = np.append(0, np.cumsum(np.diff(starts)[order]))[np.cumsum([0, *map(len, found)])]
            self.starts = np.concatenate([self.starts, self.starts[-1] + sizes[1:]])
        else:
            self.starts = np.append(self.starts, np.full(len(chunks), self.starts[-1]))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        if len(self.numbers) > REMEMBERED:
            self.forget()
        known = len(self.numbers)
        found = [np.fromiter(map(self.numbers.__getitem__, self.chunks(t)), np.int64) for t in texts]
        if fresh := list(self.numbers)[known:]:
            self.learn(fresh)
        return [gathered(self.ids, self.starts, numbers) for numbers in found]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' strings, joined by spaces."""
        return " ".join(map(self.strings.__getitem__, ids.tolist()))


def _mapped(df: DataFrame, definition: str, column: str, added: str, kind: pa.DataType, work) -> DataFrame:
    """`df` with the column `added`, which `work` makes from an encoder and the values of `column`."""
    columns = df.columns
    at, names = columns.index(column), [c for c in columns if c != added]
    blank = F.lit(None).cast("binary" if kind == pa.binary() else "string").alias(added)
    schema = df.select(*[F.col(f"`{c}`") for c in names], blank).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(definition)
        for piece in runs.pieces(batches, at):
            made = pa.array(work(encoder, piece.column(at).to_pylist()), kind)
            yield pa.RecordBatch.from_arrays([*[piece.column(columns.index(c)) for c in names], made], [*names, added])

    return df.mapInArrow(run, schema)


def encode(docs: DataFrame, definition: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """`docs` with the token ids of the whole text as little-endian unsigned 32-bit integers.

    `definition` is the content of the vocabulary's JSON file. A null text
    counts as empty and has no tokens. The strings of special tokens in a text
    become those tokens, and none are added. Other columns pass through; a
    column named `ids_col` is replaced. No step needs a shuffle, and a word is
    merged once for each run of texts that a task remembers it for.
    """
    return _mapped(
        docs, definition, text_col, ids_col, pa.binary(),
        lambda encoder, texts: [x.astype("<u4").tobytes() for x in encoder.encode([t or "" for t in texts])],
    )


def decode(encoded: DataFrame, definition: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """`encoded` with the text that its token ids stand for; null ids give an empty text.

    The vocabulary has no rule for joining tokens, so their strings are joined
    by spaces and keep their marks of word ends.
    """
    return _mapped(
        encoded, definition, ids_col, text_col, pa.string(),
        lambda encoder, ids: [encoder.decode(np.frombuffer(x or b"", "<u4")) for x in ids],
    )
