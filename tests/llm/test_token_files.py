import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from firstbill.llm import jobs, rans, token_files, tokenizing
from tests.llm.corpus import documents, generate_text

TEXT_FRAGMENTS = [
    " ",
    "\n",
    "\t",
    "\r",
    "a",
    "Z",
    "'",
    "s",
    "'ll",
    "7",
    ".",
    "é",
    "\x85",
    "\xa0",
    " ",
    "　",
    "中",
    "ก",
    "😀",
    "\x00",
    "\x1f",
    "<|endoftext|>",
]
ROWS = [
    (9, generate_text(6000, 1)),
    (-3, "Ünïcode 😀 text\n\n  twice"),
    (4, None),
    (5, ""),
    (7, "same"),
    (7, "same"),
    (7, "other"),
    (None, "no id"),
    *((doc_id, generate_text(40, doc_id)) for doc_id in range(60, 10, -1)),
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(jobs.get_default_tokenizer_path())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return tokenizing.TextEncoder(tokenizer.to_str())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens") / "with a blank")
    token_files.write_tokens(
        documents(spark, ROWS),
        path,
        jobs.get_default_tokenizer_path(),
        block_ids=300,
        segment_ids=1000,
    )
    return path


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    assert encoder.by_word
    assert encode_to_lists(encoder, texts) == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_word_cache_resets_when_full(encoder, tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 10)
    for text in (generate_text(30, seed) for seed in range(3)):
        assert encode_to_lists(encoder, [text]) == [tokenizer.encode(text).ids]
    assert len(encoder.words) <= 30


def test_incompatible_tokenizer_falls_back_to_full_text_encoding():
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = tokenizing.TextEncoder(path.read_text(encoding="utf-8"))
    expected = (
        Tokenizer.from_file(str(path))
        .encode("Two  Words", add_special_tokens=False)
        .ids
    )
    assert not encoder.by_word and encode_to_lists(encoder, ["Two  Words", None]) == [
        expected,
        [],
    ]


@pytest.mark.parametrize(
    "size, distinct", [(0, 5), (1, 5), (999, 1), (5000, 2), (70_001, 60_000)]
)
def test_streams_round_trip(size, distinct):
    ids = np.random.default_rng(size).zipf(1.3, size) % distinct
    table = rans.FrequencyTable.from_counts(np.bincount(ids, minlength=distinct))
    stream = rans.Stream(rans.encode(ids, table, segment_ids=4099), table)
    assert stream.decode().tolist() == ids.tolist()
    for index in reversed(range(len(stream.checkpoints))):
        assert (
            stream.segment(index).tolist()
            == ids[index * 4099 : (index + 1) * 4099].tolist()
        )


def test_compressed_size_is_near_entropy_bound():
    ids = np.random.default_rng(0).zipf(1.2, 1_000_000) % 50_000
    counts = np.bincount(ids)
    entropy_bytes = (
        -(counts[counts > 0] * np.log2(counts[counts > 0] / len(ids))).sum() / 8
    )
    assert (
        len(rans.encode(ids, rans.FrequencyTable.from_counts(counts)))
        < 1.02 * entropy_bytes
    )


def test_corruption_is_isolated_to_one_segment():
    ids = np.random.default_rng(0).integers(100, size=3000)
    table = rans.FrequencyTable.from_counts(np.bincount(ids))
    corrupted = bytearray(rans.encode(ids, table, segment_ids=1000))
    corrupted[-100] ^= 1
    stream = rans.Stream(bytes(corrupted), table)
    assert stream.segment(1).tolist() == ids[1000:2000].tolist()
    with pytest.raises(rans.CorruptTokensError):
        stream.segment(2)


def test_rejects_mismatched_frequency_table_and_zero_frequency_token():
    table, other_table = (
        rans.FrequencyTable.from_counts(np.array(counts))
        for counts in ([3, 1, 0], [1, 1, 1])
    )
    with pytest.raises(rans.CorruptTokensError):
        rans.Stream(rans.encode(np.array([0, 1]), table), other_table)
    with pytest.raises(ValueError, match="missing"):
        rans.encode(np.array([2]), table)


def test_token_files_store_all_rows_in_doc_id_order(spark, folder, tokenizer):
    stored = sorted(
        token_files.read_documents(spark, folder).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [0])
        for doc_id, text in ROWS
    ]
    assert sorted(((row.doc_id, row.ids) for row in stored), key=str) == sorted(
        expected, key=str
    )
    assert [row.doc_id for row in stored] == [
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
        None,
    ]
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]
    checksums = {(row.start, zlib.crc32(np.array(row.ids, "<u4"))) for row in stored}
    assert {
        (row.start, row.ids_crc32)
        for row in jobs.summarize_stored_tokens(spark, folder).collect()
    } == checksums

    segments = sorted(token_files.read_range(spark, folder, 2500, 5200).collect())
    assert len(segments) == 4 and segments[0].start == 2500
    assert [i for row in segments for i in row.ids] == [
        i for row in stored for i in row.ids
    ][2500:5200]


def test_write_rejects_overwrite_and_read_rejects_corrupt_file(spark, tmp_path):
    docs_df = documents(spark, [(1, generate_text(500, 1))])
    token_files.write_tokens(docs_df, str(tmp_path), jobs.get_default_tokenizer_path())
    with pytest.raises(FileExistsError):
        token_files.write_tokens(
            docs_df, str(tmp_path), jobs.get_default_tokenizer_path()
        )
    (part_file,) = tmp_path.glob("*.rans")
    part_file.write_bytes(part_file.read_bytes()[:-1])
    with pytest.raises(PythonException, match="checksum"):
        token_files.read_documents(spark, str(tmp_path)).collect()


def test_empty_input_round_trips(spark, tmp_path):
    token_files.write_tokens(
        documents(spark, []), str(tmp_path), jobs.get_default_tokenizer_path()
    )
    assert token_files.read_documents(spark, str(tmp_path)).collect() == []
