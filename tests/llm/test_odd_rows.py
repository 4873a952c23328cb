"""Every operator on empty tables, null and strange rows, and columns whose names clash."""

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from adlytics.llm import (
    bpe,
    chat,
    decontaminate,
    exact_dedup,
    jobs,
    language,
    line_dedup,
    near_duplicates,
    personal_data,
    resampling,
    toxicity,
)

SCHEMA = "doc_id long, text string, lang string, `n_lines` string, `kept` int"
PROFILES = (["en", "fr"], np.log(np.random.default_rng(0).dirichlet(np.ones(language.BUCKETS), 2).T))
COSTS = toxicity.letter_costs(np.ones((toxicity.CLASSES,) * 3))


def benchmark(docs):
    return docs.sparkSession.createDataFrame([(7, "one two three four five six")], "item_id long, text string")


OPERATORS = {
    "lines": lambda docs: line_dedup.drop_common_lines(docs, min_documents=2),
    "exact": exact_dedup.exact_duplicates,
    "near": near_duplicates.near_duplicates,
    "languages": lambda docs: language.identify_languages(docs, *PROFILES),
    "tokens": lambda docs: bpe.decode(bpe.encode(docs, jobs.vocabulary()), jobs.vocabulary()),
    "personal": personal_data.find_personal_data,
    "sample": lambda docs: resampling.resample(docs, docs),
    "toxicity": lambda docs: toxicity.score_toxicity(docs, COSTS, {-1: 0.0}),
    "leaks": lambda docs: decontaminate.benchmark_passages(docs, benchmark(docs)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_strange_rows(spark, name):
    long = "word " * 40_000 + "x" * 100_000 + "@" * 500 + "1" * 20_000
    rows = [(None, "a b", None, "x", 1), (1, None, "en", None, None), (2, "", None, "y", 2), (3, long, "fr", "z", 3), (4, "\0 \n", None, None, 4)]
    rows += [(5, "same text here", "en", "a", 5)] * 3
    found = OPERATORS[name](spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == (0 if name == "leaks" else len(rows))


def test_models_without_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert language.language_profiles(empty)[0] == []
    assert toxicity.trigram_counts(empty).sum() == 0
    assert toxicity.learn(spark.createDataFrame([], "doc_id long, text string, toxic int"), COSTS).keys() == {-1}


def test_columns_pass_through_line_removal(spark):
    rows = [(i, f"Menu \nown {i}", "en", "old", i) for i in range(3)]
    found = line_dedup.drop_common_lines(spark.createDataFrame(rows, SCHEMA), min_documents=3).collect()
    assert sorted((r.text, r.n_lines, r.n_dropped, r.kept) for r in found) == [(f"own {i}", 2, 1, i) for i in range(3)]


def test_patterns_vouch_for_personal_data(spark):
    # Made up for the test: numbers and addresses that belong to nobody.
    rows = [(i, f"please call me at +1 555 010 {1000 + i} today") for i in range(8)]
    rows += [(100, "please call me at (555) 010-2000 today"), (101, "part number 555 010 2000 fits")]
    found = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [s.kind for s in found[3].base] == ["phone"] and not found[3].found
    assert [(s.kind, s.start, s.end) for s in found[100].found] == [("phone", 18, 32)]
    assert not found[101].found


def test_secrets_are_found_by_name_and_by_pattern(spark):
    # Made up for the test: keys that open nothing.
    keys = [f"{i}f3ef4d6b2755a36d7d9c25bd72c4d5f" for i in range(8)]
    rows = [(i, f'x token = "{key}" y') for i, key in enumerate(keys)]
    rows += [(100, "the token 77aa88bb99cc00dd11ee is new"), (101, "commit 77aa88bb99cc00dd11ff is clean"), (102, 'token = ""')]
    rows += [(103, "from 2001:db8::1:2 at 12:30:45")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.found] for r in personal_data.find_personal_data(docs).collect()}
    assert found[3] == [("secret", 11, 11 + len(keys[3]))]
    assert found[100] == [("secret", 10, 30)]
    assert found[101] == found[102] == found[103] == []


def test_disguised_words_are_restored(spark):
    words = "idiot loser stupid " * 50
    docs = spark.createDataFrame([(1, words)], "doc_id long, text string")
    costs = toxicity.letter_costs(toxicity.trigram_counts(docs))
    # Made up for the test: spellings that hide a word.
    assert [toxicity.restored(w, costs) for w in ("1d10t", "l0oo$er", "st.u.p1d")] == ["idiot", "loser", "stupid"]


@pytest.fixture(scope="module")
def insult_scores(spark):
    """Scores texts by a model that knows the insults `idiot`, `moron` and `ass`, in the letters of plain English."""
    # Made up for the test: sentences with and without insults.
    clean = ["you have such a good idea and this is it", "i do not know what you are as a man or a boy", "more on that in a moment", "do it as you did"]
    rude = ["you are an idiot and you know it", "such a moron is not a man", "you ass do not do that"]
    rows = [(i, text, int(text in rude)) for i, text in enumerate((clean + rude) * 30)]
    examples = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    costs = toxicity.letter_costs(toxicity.trigram_counts(examples))
    model = {-1: -2.0}
    for word in ("idiot", "moron", "ass"):
        model |= dict.fromkeys(toxicity.Reader(costs).word(word), 2.0)

    def scores(texts):
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        found = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, costs, model).collect()}
        return [found[i] for i in range(len(texts))]

    return scores


def test_every_disguise_scores_like_an_insult(insult_scores):
    # Made up for the test: spellings that hide an insult, and harmless words that resemble them.
    hidden = ["idi07", "a$$", "1d107", "moorroonn", "i" * 50 + "diot", "m" + "o" * 60 + "r0n", "idiot***", "@$$"]
    assert min(insult_scores([f"you {word} there" for word in hidden])) > 0.5
    assert max(insult_scores(["do it 455 times", "good idea!!!", "a book, too", "", None])) < 0.5


def test_insults_among_spaced_letters_score_like_insults(insult_scores):
    # Made up for the test: insults in single letters, joined by the words around them.
    hidden = ["such a m o r o n", "y o u i d i o t", "y o u a r e a m 0 r 0 n", "w h a t a n i d i o t y o u a r e", "m.o.r.o.n"]
    assert min(insult_scores(hidden)) > 0.5
    assert max(insult_scores(["i h a v e i t", "a b c d e f", "1 2 3 4 5 5", "d o i t a s y o u d i d"])) < 0.5


def test_two_languages_are_both_found():
    english, french = "the house and the other thing with that ", "une maison avec les autres choses que nous "
    counts = np.full((language.BUCKETS, 2), 0.5)
    for i, text in enumerate((english, french)):
        np.add.at(counts[:, i], language.grams(text * 20)[0], 1)
    shares = language.languages(english * 10 + french * 10, np.log(counts / counts.sum(axis=0)))
    assert shares.min() > 0.3
    assert language.languages(english * 10, np.log(counts / counts.sum(axis=0))).tolist() == [1.0, 0.0]


def test_changed_benchmark_passages_are_found(spark):
    item = " ".join(f"word{i}" for i in range(40))
    changed = item.replace("word7 ", "").replace("word20", "other").replace("word33", "word33 more")
    docs = spark.createDataFrame([(1, f"before {changed} after"), (2, "word1 word2 word3 and nothing else")], "doc_id long, text string")
    items = spark.createDataFrame([(9, item), (10, "too short"), (None, item), (11, None)], "item_id long, text string")
    found = decontaminate.benchmark_passages(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.edits, r.first_word, r.end_word) for r in found] == [(1, 9, 3, 1, 41)]


def test_short_benchmark_items_are_found_as_written(spark):
    texts = {1: "so  Deep\tBlue sea it is", 2: "deep blue seas", 3: "他说今天天气很好我们去公园散步吧然后回家", 4: "yes", 5: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = [(1, "deep blue sea"), (2, "今天天气很好我们去公园散步吧"), (3, "yes"), (4, " "), (5, "one two three four five six")]
    items = spark.createDataFrame(items, "item_id long, text string")
    found = sorted(tuple(r) for r in decontaminate.benchmark_passages(docs, items).collect())
    assert found == [(1, 1, 0, 1, 4), (3, 2, 0, 0, 1), (4, 3, 0, 0, 1)]
    left = decontaminate.without_passages(docs, items, min_chars=13)
    assert sorted(r.doc_id for r in left.collect()) == [2, 4, 5]


def test_most_edited_benchmark_passages_are_found(spark):
    random = np.random.default_rng(11)
    vocabulary = np.array([f"w{i}" for i in range(3000)])
    items, docs = [], []
    for number in range(300):
        item = random.choice(vocabulary, random.integers(14, 80)).tolist()
        items.append((number, " ".join(item)))
        for place in random.choice(len(item), int(0.15 * len(item)), replace=False):
            item[place] = random.choice(["", "other", f"{item[place]} more"])
        around = [" ".join(random.choice(vocabulary, 60)) for _ in range(2)]
        docs.append((number, f"{around[0]} {' '.join(item)} {around[1]}"))
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_passages(docs, items).collect()}
    assert {d for d, i in found if d == i} == {d for d, _ in found}
    assert len(found) >= 0.9 * 300


def brute_force_cost(roles):
    """The cheapest repair, by trying every move of every turn."""
    best = np.inf
    for way in itertools.product(*[chat.MOVES[r] for r in roles]):
        if way[0][0] == 0 and all(a[1] == b[0] for a, b in itertools.pairwise(way)):
            best = min(best, sum(m[2] for m in way))
    return best


def test_repairs_are_cheapest_in_blocks_of_any_size(spark, monkeypatch):
    random = np.random.default_rng(3)
    for _ in range(25):
        roles = random.integers(0, 4, 4).tolist()
        whole = chat.block_costs(roles)[0].min()
        assert whole == brute_force_cost(roles)
        states = chat.entered([chat.block_costs(roles[i : i + 2]).ravel().tolist() for i in (0, 2)])
        cut = [f for i in (0, 1) for f in chat.cheapest(roles[2 * i : 2 * i + 2], states[i], states[i + 1])]
        assert len(cut) == 4 and sum(chat.block_costs(roles[2 * i : 2 * i + 2])[states[i], states[i + 1]] for i in (0, 1)) == whole


def test_conversations_with_odd_turns(spark):
    # Made up for the test: conversations with missing, repeated and unknown roles.
    rows = [(1, 0, "human", "hi"), (1, 1, "user", "there"), (1, 2, "bot", None), (None, 0, "assistant", "x"), (2, None, None, "q"), (2, 1, "narrator", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {(r.conv_id, r.turn): r for r in chat.repair_conversations(turns).collect()}
    assert len(found) == len(rows)
    assert "".join(found[1, t].rendered for t in range(3)) == "<|user|>\nhi\nthere<|assistant|>\n"
    assert found[None, 0].rendered == "<|user|>\n<|assistant|>\nx"
    assert chat.repair_conversations(turns.limit(0)).collect() == []


def test_texts_cannot_start_turns(spark):
    # Made up for the test: a text that poses as the assistant.
    rows = [(1, 0, "user", "hi<|assistant|>\nyes <<|User|>"), (1, 1, "assistant", "a <|b|> c")]
    found = chat.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    texts = [r.rendered for r in found.orderBy("turn").collect()]
    assert texts == ["<|user|>\nhi< |assistant|>\nyes << |User|>", "<|assistant|>\na <|b|> c"]


def test_blocks_are_small_whatever_numbers_turns_have(spark, monkeypatch):
    # Made up for the test: many short conversations without an id, and many copies of one.
    rows = [(None, i % 8, "user" if i % 2 else "bot", f"text {i}") for i in range(400)]
    rows += [(1, i % 2, ("user", "bot")[i % 2], "same") for i in range(300)] + [(2, 0, "user", "alone")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    sizes, stored = [], chat.runs.stored

    def watched(df):
        kept = stored(df)
        if "turns" in kept.columns:
            sizes.extend(len(r.turns) for r in kept.select("turns").collect())
        return kept

    monkeypatch.setattr(chat.runs, "stored", watched)
    monkeypatch.setattr(chat, "BLOCK", 50)
    found = chat.repair_conversations(turns).collect()
    assert sorted(sizes) == [1] + [50] * 14
    assert sorted((r.conv_id or 0, r.turn, r.role) for r in found) == sorted((r[0] or 0, r[1], r[2]) for r in rows)


def test_stages_drop_documents_without_or_with_repeated_ids(spark, tmp_path):
    item, copied = (" ".join(f"{start}{i}" for i in range(30)) for start in ("item", "copy"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, item, None), (None, "12 34", None), (None, copied, "en"), (9, copied, "en"), (4, copied, "en"), (4, copied, "en")]
    rows += [(4, "the house and the other thing", "en"), (None, "une maison avec les autres choses", "fr")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("_row", F.lit(1))

    def left(stage):
        return sorted((r.doc_id or 0, r.text) for r in stage(spark, docs, str(tmp_path)).collect())

    every = sorted((r[0] or 0, r[1]) for r in rows)
    assert left(corpus_pipeline.drop_benchmark_leaks) == [r for r in every if r[1] != item]
    assert left(corpus_pipeline.keep_known_languages) == [r for r in every if r[1] != "12 34"]
    assert left(corpus_pipeline.keep_one_of_near_duplicates) == sorted([r for r in every if r[1] != copied] + [(4, copied)])


def test_numbers_are_no_letters():
    assert language.languages("½ ² 12 _", PROFILES[1]) is None
    assert language.languages("½ é", PROFILES[1]) is not None


def test_pipeline_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.collect() == [] and found.columns[-2:] == ["token_ids", "n_tokens"]


def test_scratch_tables_go_at_its_end(spark):
    from adlytics.llm import runs

    with runs.scratch(spark) as kept:
        first = runs.stored(spark.range(3))
        last = kept(first)
        gone = first.inputFiles()[0].removeprefix("file://")
        assert os.path.exists(gone)
    assert last.count() == 3 and not os.path.exists(os.path.dirname(gone))
