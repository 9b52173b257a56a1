"""Tests that per-word and full-text encoding produce the same token IDs. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from shutterwatch.llm.tokenizing import TextEncoder, resolve_tokenizer_path

FRAGMENTS = [
    *"aZé9,,..!'  \n\t\u0301\u00a0",
    "'s",
    "'ll",
    "...",
    "word",
    "U.S.",
    "<|endoftext|>",
]


def assert_matches_full_text_encoding(encoder, path, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        [*encoding.ids, 0] for encoding in expected
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_splitting_preserves_token_ids(spark, name):
    rng = random.Random(1)
    path = resolve_tokenizer_path(name)
    encoder = TextEncoder(spark, path, end_id=0)
    assert encoder._by_word
    assert_matches_full_text_encoding(
        encoder, path, ["".join(rng.choices(FRAGMENTS, k=12)) for _ in range(20_000)]
    )


def test_falls_back_to_full_text_encoding_when_punctuation_is_not_split(
    spark, tmp_path
):
    tokenizer = Tokenizer(models.WordLevel({"?": 1, "so": 2, "so,": 3}, "?"))
    path = f"{tmp_path}/tokenizer.json"
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(path)
    assert_matches_full_text_encoding(
        TextEncoder(spark, path, end_id=0), path, ["so, so so.", ""]
    )
