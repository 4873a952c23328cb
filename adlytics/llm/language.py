"""The languages of a document, as a mixture estimated from its words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.llm import runs

BUCKETS = 1 << 16
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
#: ASCII letters in lower case, other ASCII characters as spaces, other bytes as they are.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each run of three bytes of `text` with the blanks around words, and where words start."""
    raw = np.frombuffer((" " + text + "  ").encode("utf-8", "surrogatepass").translate(FOLDED), np.uint8)
    codes = raw.astype(np.uint32)
    buckets = ((codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(2654435761)) >> np.uint32(16)
    letters = raw[1:-1] != 32
    inside = letters | (raw[:-2] != 32)
    starts = np.flatnonzero(letters & (raw[:-2] == 32))
    places = np.cumsum(inside) - inside
    return buckets[inside], places[starts]


def language_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages of `docs`, and the log probability of each bucket in each of them.

    Counts every three-byte run of every text. Tasks add up their own counts
    first, and what reaches the caller is one number for each language and
    bucket. Rows without a text or language are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}
        for langs, texts in runs.slices(batches):
            for lang, text in zip(langs, texts, strict=True):
                counts = held.setdefault(lang, np.zeros(BUCKETS, np.int64))
                found = grams(text)[0]
                if len(found) > BUCKETS // 4:
                    counts += np.bincount(found, minlength=BUCKETS)
                else:
                    np.add.at(counts, found, 1)
        for lang, counts in held.items():
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(some), pa.string()), pa.array(some), pa.array(counts[some])],
                ["lang", "bucket", "seen"],
            )

    known = docs.select(F.col(f"`{lang_col}`").cast("string").alias("lang"), F.col(f"`{text_col}`").alias("text")).dropna()
    rows = (
        known.mapInArrow(count, "lang string, bucket long, seen long")
        .groupBy("lang", "bucket")
        .agg(F.sum("seen").alias("seen"))
        .toPandas()
    )
    langs = sorted(set(rows["lang"]))
    counts = np.full((BUCKETS, len(langs)), 0.5)
    counts[rows["bucket"], np.searchsorted(langs, rows["lang"])] += rows["seen"]
    return langs, np.log(counts / counts.sum(axis=0))


def mixture(likelihoods: np.ndarray, passes: int = 30) -> tuple[np.ndarray, float]:
    """Shares of the languages (columns) that make the words (rows) likeliest, and the log likelihood."""
    top = likelihoods.max(axis=1, keepdims=True)
    odds = np.exp(likelihoods - top)
    shares = np.full(odds.shape[1], 1 / odds.shape[1])
    for _ in range(passes):
        total = odds @ shares
        new = shares * ((1 / total) @ odds) / len(odds)
        if np.abs(new - shares).max() < 1e-3:
            break
        shares = new
    return shares, float(np.log(odds @ shares).sum() + top.sum())


def languages(text: str | None, profiles: np.ndarray, penalty: float = 3.0) -> np.ndarray | None:
    """The share of each language in `text`; nothing if it has no letter or no language is known.

    Starts with the likeliest single language and adds the one with the largest
    share in the mixture of all, as long as the log likelihood grows by more
    than `penalty` times the logarithm of the number of words.
    """
    if not text or not profiles.shape[1] or not LETTER.search(text):
        return None
    buckets, starts = grams(text)
    words = np.add.reduceat(profiles[buckets], starts, axis=0)
    single = words.sum(axis=0)
    chosen, best = [int(single.argmax())], float(single.max())
    shares = np.zeros(profiles.shape[1])
    shares[chosen] = 1
    if profiles.shape[1] == 1 or words.max(axis=1).sum() - best <= penalty * np.log(len(words) + 1):
        return shares
    for lang in np.argsort(-mixture(words)[0], kind="stable"):
        if lang not in chosen:
            found, likelihood = mixture(words[:, [*chosen, lang]])
            if likelihood - best <= penalty * np.log(len(words) + 1):
                break
            chosen.append(int(lang))
            best = likelihood
            shares[chosen] = found
    return shares


def in_known_languages(docs: DataFrame, profiles: np.ndarray, text_col: str = "text") -> DataFrame:
    """The rows of `docs`, with all their columns, whose text is in one of the languages; see `languages`."""
    text = docs.columns.index(text_col)

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = profiles.astype(np.float32)
        for piece in runs.pieces(batches, text):
            yield piece.filter(pa.array([languages(t, table) is not None for t in piece.column(text).to_pylist()], pa.bool_()))

    return docs.mapInArrow(known, docs.schema)


def identify_languages(
    docs: DataFrame, langs: list[str], profiles: np.ndarray, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """For every row of `docs` the languages of its whole text.

    Returns `doc_id`, `lang_pred` (the language with the largest share), `score`
    (that share) and `langs` (all chosen languages with their shares). A text
    that is null or has no letter gets `und` and a score of 0, and so does every
    text when `langs` is empty. Of equal shares the first language in order wins.
    Repeated rows come back repeated.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = profiles.astype(np.float32)
        for ids, texts in runs.slices(batches):
            found = [languages(t, table) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()),
                    pa.array([UNKNOWN if s is None else langs[int(s.argmax())] for s in found], pa.string()),
                    pa.array([0.0 if s is None else min(1.0, float(s.max())) for s in found], pa.float64()),
                    pa.array(
                        [[] if s is None else [(langs[i], float(s[i])) for i in np.flatnonzero(s)] for s in found],
                        pa.map_(pa.string(), pa.float64()),
                    ),
                ],
                ["doc_id", "lang_pred", "score", "langs"],
            )

    return docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text")).mapInArrow(
        identify, "doc_id long, lang_pred string, score double, langs map<string, double>"
    )
