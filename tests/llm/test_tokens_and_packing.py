"""Token ids, packed windows and token files against direct encoding."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickwise.llm import packing, token_files
from clickwise.llm.tokens import TextEncoder, tokenizer_file

# Made-up texts: white space of all kinds, other scripts, special-token strings, control characters.
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "The  quick\tfox.\n\n Jumps,  over  ", "don't I'LL we've 'tis", "é è  ö ñ",
    "漢字 かな　 カナ", "<|endoftext|> x <|startoftext|>", "a<|endoftext|>b.<|endoftext|>, c", "<|endoftext|>\n<|endoftext|>  d", "x" * 5000, "á b̈ ́c", "12 345,6 7.8", "\x00 \x1f \x7f a",
    "word " * 3000, "word " * 3000,
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both(request):
    path = tokenizer_file(request.param)
    direct = Tokenizer.from_file(path)
    with open(path, "rb") as f:
        return TextEncoder(f.read()), direct


def ids_of(direct, text):
    return direct.encode(text or "", add_special_tokens=False).ids


def same(both, texts):
    ids, offsets = both[0].encode(pa.array(texts, pa.string()))
    for text, a, b in zip(texts, offsets[:-1], offsets[1:]):
        assert ids[a:b].tolist() == ids_of(both[1], text), repr(text)


def test_odd_texts_encode_as_a_whole(both):
    same(both, ODD_TEXTS)


@settings(max_examples=150, deadline=None)
@given(texts=st.lists(st.text(st.sampled_from("ab É\n\t.,'sé 　 Σ́漢 1"), max_size=30), max_size=5))
def test_any_texts_encode_as_a_whole(both, texts):
    same(both, texts)


def frame(spark, texts):
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, start string")


def test_packing_places_each_id_once_without_padding(spark):
    direct = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    texts = ODD_TEXTS + [f"number {i} " * i for i in range(200)]
    pieces = packing.pack_documents(frame(spark, texts).repartition(3), tokenizer_file("byte_bpe_50k.json")).collect()
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own])
        assert ids.tolist() == ids_of(direct, text) + [0]
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    windows = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert windows.get(p.sequence_id, 0) == p.offset
        windows[p.sequence_id] = p.offset + p.length
    assert all(n <= 1024 and n & (n - 1) == 0 for n in windows.values())


def test_packing_an_empty_table(spark):
    assert packing.pack_documents(frame(spark, []), tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_level_packer_takes_the_least_sum_of_squares():
    rng = np.random.default_rng(7)
    packer = packing.LevelPacker(16)
    for size in rng.integers(1, 16, 3000).tolist():
        before = packer.levels.copy()
        options = []
        for level in [0, *np.flatnonzero(before[:-1]).tolist()]:
            if level + size <= 16:
                after = before.copy()
                after[level] -= level > 0
                after[level + size] += level + size < 16
                options.append(int((after[1:16] ** 2).sum()))
        packer.add((None, 0, np.zeros(size), size), size)
        assert int((packer.levels[1:16] ** 2).sum()) == min(options)


def test_token_files_read_back_what_was_written(spark, tmp_path):
    direct = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    folder = f"{tmp_path}/tokens"
    token_files.write_token_files(frame(spark, ODD_TEXTS), folder, tokenizer_file("word_bpe_49k.json"), sequence=64)
    start = 0
    for row in sorted(token_files.read_token_files(spark, folder).collect()):
        ids = ids_of(direct, ODD_TEXTS[row.doc_id]) + [1]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert start == sum(r.n_tokens for r in spark.read.parquet(f"{folder}/manifest").collect())


def test_one_sequence_is_read_by_its_number(spark, tmp_path):
    folder = f"{tmp_path}/tokens"
    token_files.write_token_files(frame(spark, ["a b c " * 40]), folder, tokenizer_file("word_bpe_49k.json"), sequence=16)
    name = spark.read.parquet(f"{folder}/manifest").first().name
    shard = token_files.open_sequences(folder, name)
    ids, mask = token_files.sequence_at(shard, 121 // 16)
    assert len(ids) == 16 and mask.sum() == 121 % 16 and ids[mask][-1] == 1


def test_token_files_of_an_empty_table(spark, tmp_path):
    token_files.write_token_files(frame(spark, []), f"{tmp_path}/t", tokenizer_file("word_bpe_49k.json"))
    assert token_files.read_token_files(spark, f"{tmp_path}/t").count() == 0
