"""Tests for per-word tokenisation, bit packing and shard file round trips."""

import itertools
import random
import shutil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from shutterwatch.llm import queries
from shutterwatch.llm.bit_packing import required_bit_width, pack_ids, unpack_ids
from shutterwatch.llm.token_files import TokenShard, read_token_files, write_token_files
from shutterwatch.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_texts,
    make_dirty_documents,
)
from tests.support import collect_as_dict, records

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


def encoded(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]


def starts(ids):
    return dict(
        zip(
            sorted(ids),
            itertools.accumulate(
                (len(ids[doc_id]) for doc_id in sorted(ids)), initial=0
            ),
        )
    )


@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, monkeypatch, name):
    monkeypatch.setattr("shutterwatch.llm.tokenizing.MEMORY_BYTES", 50_000)
    rng = random.Random(1)
    encoder = TextEncoder(spark, resolve_tokenizer_path(name), end_id=2)
    fragments = [
        *"   \n\n\t\r  \u0085\x1c\x00aBéΣİ́🍜17'.!",
        "'s",
        "ll",
        "<|endoftext|>",
        "word",
    ]
    for _ in range(4):
        texts = [
            *EDGE_CASE_TEXTS,
            *(
                "".join(rng.choices(fragments, k=rng.randrange(25)))
                for _ in range(2000)
            ),
        ]
        assert encoded(encoder, texts) == list(
            brute_force.encode_texts(dict(enumerate(texts)), name, 2).values()
        )
    assert encoded(encoder, [None, ""]) == [[2], [2]]


def test_falls_back_to_full_text_encoding_when_tokens_span_spaces(spark, tmp_path):
    Tokenizer(models.WordLevel({"?": 0, "new york": 1}, unk_token="?")).save(
        f"{tmp_path}/phrases.json"
    )
    assert encoded(
        TextEncoder(spark, f"{tmp_path}/phrases.json", end_id=2), ["new york"]
    ) == [[1, 2]]


@pytest.mark.parametrize("bits", range(1, 33))
def test_packing_produces_little_endian_bit_stream(bits):
    ids = np.append(
        np.random.default_rng(bits).integers(0, 1 << bits, 150), [0, (1 << bits) - 1]
    )
    packed = pack_ids(ids, bits)
    assert packed == sum(
        int(value) << index * bits for index, value in enumerate(ids)
    ).to_bytes(24 * bits, "little")
    assert unpack_ids(packed, bits)[: len(ids)].tolist() == ids.tolist()
    with pytest.raises(ValueError, match="cannot be packed"):
        pack_ids(ids + 1, bits)


def test_required_bit_width_is_minimal():
    assert [
        required_bit_width(max_id) for max_id in (0, 1, 2, 50_256, 65_535, 65_536)
    ] == [1, 1, 2, 16, 16, 17]


def test_job_matches_reference_tokenizer(spark, small_dir):
    ids = brute_force.encode_texts(read_texts(small_dir), BYTE_LEVEL_TOKENIZER, 2)
    actual = collect_as_dict(
        queries.token_id_files(spark, small_dir),
        "doc_id",
        "start",
        "n_tokens",
        "ids_crc32",
    )
    assert actual == {
        doc_id: (start, len(ids[doc_id]), brute_force.ids_crc32(ids[doc_id]))
        for doc_id, start in starts(ids).items()
    }


def test_dirty_rows_round_trip_through_many_17_bit_shards(
    spark, session_settings, tmp_path
):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = dict(
        enumerate(
            [
                generate_text(0, 100_000),
                *EDGE_CASE_TEXTS,
                *(generate_text(n, n) for n in range(150)),
            ],
            start=-20,
        )
    )
    path = f"{tmp_path}/token files"
    expected = brute_force.encode_texts(texts, BYTE_LEVEL_TOKENIZER, 70_000)
    manifest = write_token_files(
        make_dirty_documents(spark, texts),
        path,
        resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER),
        70_000,
        500,
    )
    actual = collect_as_dict(read_token_files(spark, path), "doc_id", "start", "ids")
    assert {
        doc_id: np.frombuffer(ids, "<u4").tolist()
        for doc_id, (_, ids) in actual.items()
    } == expected
    assert {doc_id: start for doc_id, (start, _) in actual.items()} == starts(expected)

    assert manifest.count() > 20
    for entry in records(manifest):
        with pa.memory_map(f"{path}/{entry['file']}") as file:
            shard = TokenShard(file)
            assert shard.bits == 17
            assert (
                shard.document(entry["last_doc_id"]).tolist()
                == expected[entry["last_doc_id"]]
            )
            with pytest.raises(KeyError):
                shard.document(entry["last_doc_id"] + 1)


def test_ignores_orphaned_shards_and_detects_truncation(spark, out_dir):
    docs = documents(spark, {1: "some text"})
    (entry,) = records(
        write_token_files(
            docs, out_dir, resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER), 2
        )
    )
    shard_path = Path(out_dir, entry["file"])
    shutil.copy(shard_path, shard_path.with_stem("left-by-a-lost-executor"))
    assert collect_as_dict(read_token_files(spark, out_dir), "doc_id", "start") == {
        1: 0
    }
    with pytest.raises(FileExistsError):
        write_token_files(
            docs, out_dir, resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER), 2
        )
    with pytest.raises(ValueError, match="incomplete"):
        TokenShard(pa.BufferReader(shard_path.read_bytes()[:-1]))
