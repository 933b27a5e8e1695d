"""Tokens against the tokenizers library, and the way back to the text."""

from __future__ import annotations

import json
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larder.llm.byte_pairs import decode_tokens, encode_texts, read_tokenizer

END = "<|endoftext|>"


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def made_up_texts() -> list[str | None]:
    rng = random.Random(2)
    letters = [*" '  \n\t absrtvelmd19!?éß漢字🙂́\u0085\x1c", END]
    mixed = ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(2000)]
    # One character of every kind that Unicode has, between letters, numbers, signs and spaces.
    points = [f"a{chr(p)}1{chr(p)}!{chr(p)} {chr(p)}" for p in range(0, 0x30000, 7) if not 0xD800 <= p < 0xE000]
    return [None, "", " ", "it's we'll 'sabc ''s !'d ' s", "a" * 100_001, "ab" * 50_000, " " * 999, END * 3, "<|endof", "text|>", *mixed, *points, "", "twice", "twice"]


def test_tokens_and_texts_equal_the_library(spark, vocabulary):
    texts, library = made_up_texts(), Tokenizer.from_file(vocabulary)
    tokenizer = read_tokenizer(vocabulary)
    rows = spark.createDataFrame([(i, t, "old", 5, "old") for i, t in enumerate(texts)], "doc_id long, text string, ids string, n_tokens int, decoded string")
    encoded = encode_texts(rows.repartition(3), tokenizer)
    assert encoded.columns == ["doc_id", "text", "decoded", "ids", "n_tokens"]
    got = {r["doc_id"]: r for r in decode_tokens(encoded, tokenizer).collect()}
    for i, t in enumerate(texts):
        want = library.encode(t or "", add_special_tokens=False).ids
        assert got[i]["n_tokens"] == len(want)
        assert bytes(got[i]["ids"]) == b"".join(n.to_bytes(4, "little") for n in want)
        assert got[i]["decoded"] == (t or "") == library.decode(want, skip_special_tokens=False)


def test_nothing_stays_nothing(spark, vocabulary):
    tokenizer = read_tokenizer(vocabulary)
    assert decode_tokens(encode_texts(spark.createDataFrame([], "text string"), tokenizer), tokenizer).isEmpty()
    odd = spark.createDataFrame([(None,), (bytearray(b"\xff\xff\xff\x7f"),)], "ids binary")
    assert [r["decoded"] for r in decode_tokens(odd, tokenizer).collect()] == ["", ""]


def test_half_a_character_decodes_to_a_replacement(spark, vocabulary):
    tokenizer, library = read_tokenizer(vocabulary), Tokenizer.from_file(vocabulary)
    ids = library.encode("漢🙂").ids[:-1]
    rows = spark.createDataFrame([(1,)], "doc_id int").withColumn("ids", F.lit(b"".join(n.to_bytes(4, "little") for n in ids)))
    assert decode_tokens(rows, tokenizer).first()["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_other_kinds_of_vocabulary_are_refused(tmp_path, vocabulary):
    with open(vocabulary, encoding="utf-8") as file:
        spec = json.load(file)
    spec["normalizer"] = {"type": "Lowercase"}
    path = tmp_path / "lower.json"
    path.write_text(json.dumps(spec))
    with pytest.raises(ValueError):
        read_tokenizer(str(path))
