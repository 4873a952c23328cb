"""Texts that look like something else."""

import numpy as np
from tokenizers import Tokenizer

from adlytics.llm import bpe, jobs, personal_data


def test_special_tokens_in_other_case_are_ordinary_text(spark):
    texts = ["the <|ENDOFTEXT|> end", "the <|endoftext|> end", "<|EndOfText|><|endoftext|>", "S<|endoftext|>S", "<|startoftext|> s <|STARTOFTEXT|>"]
    library = Tokenizer.from_str(jobs.vocabulary())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in bpe.encode(docs, jobs.vocabulary()).collect():
        expected = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == expected


def test_every_character_is_encoded_as_by_the_library():
    library, encoder = Tokenizer.from_str(jobs.vocabulary()), bpe.Encoder(jobs.vocabulary())
    characters = [chr(c) for c in range(1, 0x110000) if not 0xD800 <= c < 0xE000]
    for start in range(0, len(characters), 50_000):
        texts = [f"a{c}b{c}{c}1 {c}-" for c in characters[start : start + 50_000]]
        expected = library.encode_batch(texts, add_special_tokens=False)
        assert [x.tolist() for x in encoder.encode(texts)] == [e.ids for e in expected]


def test_address_parts_may_start_with_many_zeros(spark):
    # Made up for the test: addresses in an unusual form.
    texts = ["at " + "0" * 5000 + "1.2.3.4 here", "0.0.0.0", "1.2.3.0256"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [s.kind for s in r.base] for r in personal_data.find_personal_data(docs).collect()}
    assert found == {0: ["ip"], 1: ["ip"], 2: []}
