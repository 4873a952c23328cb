"""Personal data in documents: e-mail and IP addresses, card and phone numbers, and secrets such as access tokens.

Strict patterns find well-formed identifiers, and secrets that are assigned to a
name which says so. These are the seeds of a search
for others: the words around them are lexical patterns, and a pattern that
mostly holds identifiers of one kind vouches for what else stands in it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlytics.llm import runs

KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"
LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Numbers written in groups, and the parts of an address around its sign.
NUMBER = re.compile(r"\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,18}(?![0-9])")
BEFORE, AFTER = re.compile(r"[^\s@]{1,64}$"), re.compile(r"[^\s@]{1,255}")
#: IPv6 addresses.
GROUPS = re.compile(r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{0,4}:){3,7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])")
#: A quoted value of a name that stands for a secret.
NAMED_SECRET = re.compile(
    r"""(?:token|secret|passw(?:or)?d|api[_-]?key|access[_-]?key)["']?[ \t]*[:=]{1,2}[ \t]*["']([!#-&(-~]{8,256})["']""", re.IGNORECASE
)
#: What may be a secret elsewhere, if it has letters and digits.
KEY = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,256}+(?![A-Za-z0-9+/_-])")
LETTERS_AND_DIGITS = re.compile(r"(?=[^0-9]*[0-9])[^A-Za-z]*[A-Za-z]")
EDGES = "\"'.,;:?!()[]{}<>"
SIGNS = EDGES + "=|*-"
SPAN = "struct<start: long, kind: string, end: long>"
#: Bytes of text read at once; what is found in them, with the words around it, can take many times as much.
READ_CHARS = 1_000_000


def digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(number: str) -> bool:
    """Whether the last digit checks the others: every second one from the right counts double, digit by digit."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return (doubled + sum(map(int, number[-1::-2]))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right. Looks outwards from each sign, so long words cost no more than others."""
    free, at = 0, text.find("@")
    while at >= 0:
        local = LOCAL.match(text[free:at][::-1])
        domain = DOMAIN.match(text, at + 1)
        free = at + 1
        if local and domain:
            free = domain.end()
            yield at - local.end(), free
        at = text.find("@", free)


def base_spans(text: str) -> list[dict]:
    """All well-formed identifiers of a text, by start and then in the order of KINDS."""
    found = [(start, 0, end) for start, end in emails(text)]
    for m in IP.finditer(text):
        if all(len(p) < 4 and int(p or 0) < 256 for p in (part.lstrip("0") for part in m[0].split("."))):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if 14 <= len(m[0]) and 14 <= len(number := digits(m[0])) <= 19 and passes_luhn(number):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 10 <= len(digits(m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return [{"start": a, "kind": KINDS[k], "end": b} for a, k, b in sorted(found)]


def candidates(text: str, known: list[dict]) -> list[tuple[int, int, list[str]]]:
    """(start, end, kinds) of what looks like an identifier and isn't in `known`."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        before, after = BEFORE.search(text[max(free, at - 64) : at]), AFTER.match(text, at + 1)
        if before and after:
            found.append((at - len(before[0]), after.end() - len(after[0]) + len(after[0].rstrip(EDGES)), ["email"]))
        free = at + 1
        at = text.find("@", free)
    for m in NUMBER.finditer(text):
        n = len(digits(m[0]))
        found.append((*m.span(), ["phone"] * (n <= 15) + ["card"] * (n >= 12)))
    found += [(*m.span(), ["ip"]) for m in GROUPS.finditer(text)]
    found += [(*m.span(), [SECRET]) for m in KEY.finditer(text) if LETTERS_AND_DIGITS.match(m[0])]
    return [c for c in found if c[2] and not any(k["start"] < c[1] and c[0] < k["end"] for k in known)]


def contexts(text: str, start: int, end: int) -> list[str]:
    """The lexical patterns around a span: the word before it, two words before it, and one on each side."""
    before = [w for word in text[max(0, start - 60) : start].lower().split() if (w := word.strip(SIGNS))][-2:]
    after = [w.strip(EDGES) for w in text[end : end + 30].lower().split()[:1]]
    if not before:
        return []
    return [f"{before[-1]} _"] + [" ".join(before) + " _"] * (len(before) == 2) + [f"{before[-1]} _ {w}" for w in after]


def scored_patterns(edges: DataFrame, support: int, passes: int) -> DataFrame:
    """`pattern`, `kind` and `trust` of the patterns that hold at least `support` seeds of a kind.

    `edges` has a row for each pattern and each distinct instance in it: `seed`
    is the kind of a well-formed identifier, `kinds` what another may be. In
    each pass a pattern's trust is the mean score of its instances, and an
    instance that is no seed takes the trust of its best pattern.
    """
    seeds = edges.where("seed is not null")
    strong = seeds.groupBy("pattern", F.col("seed").alias("kind")).count().where(F.col("count") >= support)
    held = runs.stored(edges.join(strong.select("pattern").distinct(), "pattern", "left_semi"))
    sizes = held.groupBy("pattern").agg(F.count("*").alias("size"))
    seed_scores = held.where("seed is not null").groupBy("pattern", F.col("seed").alias("kind")).agg(F.count("*").alias("score"))
    others = held.where("seed is null").select("pattern", "instance", F.explode("kinds").alias("kind"))

    def trust(scores: DataFrame) -> DataFrame:
        total = scores.groupBy("pattern", "kind").agg(F.sum("score").alias("score"))
        return total.join(sizes, "pattern").select("pattern", "kind", (F.col("score") / F.col("size")).alias("trust"))

    trusted = trust(seed_scores)
    for _ in range(passes):
        best = others.join(trusted, ["pattern", "kind"]).groupBy("instance", "kind").agg(F.max("trust").alias("score"))
        gained = others.join(best, ["instance", "kind"]).select("pattern", "kind", "score")
        trusted = runs.stored(trust(seed_scores.unionByName(gained)))
    return trusted.join(strong.select("pattern", "kind"), ["pattern", "kind"], "left_semi")


def find_personal_data(
    docs: DataFrame,
    support: int = 5,
    trust: float = 0.8,
    passes: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """For every row of `docs` the personal data in its whole text.

    Returns `doc_id`, `base` (well-formed identifiers) and `found` (quoted secrets
    and what else patterns vouch for), both arrays of `start`, `kind` and `end` in characters,
    the end exclusive. A pattern vouches for a kind if it holds at least
    `support` different seeds of it and a trust of `trust`.

    A null or empty text has none. Copies of an identifier in a pattern count
    once, so copied documents lend no weight. Repeated rows come back repeated,
    and an empty table gives no rows. The texts are read once; only identifiers
    and the words next to them are written and shuffled.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in runs.slices(batches, chars=READ_CHARS):
            base, named, seen = [], [], []
            for text in texts:
                text = text or ""
                known = base_spans(text)
                secrets = [{"start": m.start(1), "kind": SECRET, "end": m.end(1)} for m in NAMED_SECRET.finditer(text)]
                spots = [(k["start"], k["end"], k["kind"], []) for k in known + secrets]
                spots += [(a, b, None, kinds) for a, b, kinds in candidates(text, known + secrets)]
                base.append(known)
                named.append(secrets)
                seen.append(
                    [
                        {"start": a, "end": b, "seed": seed, "kinds": kinds, "instance": text[a:b].lower(), "patterns": contexts(text, a, b)}
                        for a, b, seed, kinds in spots
                    ]
                )
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(base, spans), pa.array(named, spans), pa.array(seen, spots_type)],
                ["doc_id", "base", "named", "spots"],
            )

    spans = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))
    spot = [("start", pa.int64()), ("end", pa.int64()), ("seed", pa.string()), ("kinds", pa.list_(pa.string()))]
    spots_type = pa.list_(pa.struct([*spot, ("instance", pa.string()), ("patterns", pa.list_(pa.string()))]))
    spots_sql = "struct<start: long, end: long, seed: string, kinds: array<string>, instance: string, patterns: array<string>>"
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text")).mapInArrow(
        read, f"doc_id long, base array<{SPAN}>, named array<{SPAN}>, spots array<{spots_sql}>"
    )
    rows = runs.stored(rows.withColumn("row", F.monotonically_increasing_id()))

    spots = rows.select("row", F.inline("spots")).withColumn("pattern", F.explode("patterns"))
    edges = spots.groupBy("pattern", "instance").agg(F.max("seed").alias("seed"), F.first("kinds").alias("kinds"))
    trusted = scored_patterns(edges, support, passes).where(F.col("trust") >= trust)
    vouched = (
        spots.where("seed is null")
        .join(trusted.select("pattern", F.col("kind").alias("as")), "pattern")
        .where(F.array_contains("kinds", F.col("as")))
        .groupBy("row", "start", "end")
        .agg(F.min("as").alias("kind"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("found"))
    )
    none = F.array().cast(f"array<{SPAN}>")
    found = F.sort_array(F.concat("named", F.coalesce("found", none)))
    return rows.join(vouched, "row", "left").select("doc_id", "base", found.alias("found"))


def joined(spans: Column) -> Column:
    """Spans as text: kind:start:end by start and then in the order of KINDS, secrets last, with commas between."""
    place = F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"), F.array_position(F.array(*map(F.lit, (*KINDS, SECRET))), s["kind"]).alias("order"), s["end"].alias("end"), s["kind"].alias("kind")
        ),
    )
    return F.array_join(F.transform(F.sort_array(place), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
