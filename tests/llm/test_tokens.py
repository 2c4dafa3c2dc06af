"""Token coding: exact round trips, and the same ids as the libraries give for whole texts."""

import os
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meteolake.llm import byte_bpe, token_files
from meteolake.llm.pretokens import SPLIT_PATTERN, PretokenEncoder
from meteolake.llm.word_packing import BLOCK, pack, unpack

# Made-up texts with odd white space, scripts and control characters.
ODD_TEXTS = [
    None, "", " ", "  ", " a", "a ", "a  b", "a   b", "a \n b", "\n\n b", "x\n\n b", "it's  'll d'", "▁▁ <unk> <s>",
    "日本語 テキスト　全角", "\x00\x01 \x1c a\x1c b", "a" * 5000, "ab " * 3000, " " * 3000, "é́ 🎉👩‍👩‍👧 12345678 ½",
    "\r\n\r\n\t x", "x  y z", "<|endoftext|> hi", "the same", "the same",
]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def codec(ranks):
    return byte_bpe.ByteBpe(ranks), tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@settings(deadline=None, max_examples=60)
@given(st.lists(st.lists(st.integers(0, 2**60 - 1) | st.integers(0, 50_000), min_size=1, max_size=150), max_size=4))
def test_packing_gives_back_the_ids(blocks):
    sizes = np.array([len(b) for b in blocks], np.int64)
    ids = np.array([i for b in blocks for i in b], np.uint64)
    words, n_words = pack(ids, sizes)
    assert n_words.sum() == len(words)
    assert unpack(words, n_words, sizes).tolist() == ids.tolist()


def test_small_ids_share_words_and_wide_ones_escape():
    assert pack(np.zeros(60, np.uint64), np.array([60]))[1].tolist() == [1]
    assert pack(np.array([1, 2**59, 1], np.uint64), np.array([3]))[1].tolist() == [3]
    assert pack(np.full(BLOCK, 7, np.uint64), np.array([BLOCK]))[1].tolist() == [-(-BLOCK // 20)]
    with pytest.raises(ValueError):
        pack(np.array([2**60], np.uint64), np.array([1]))


def test_bpe_matches_the_rank_library(codec):
    own, library = codec
    ids, at = own.encode(pa.array(ODD_TEXTS))
    data, to = own.decode(ids, at)
    for i, text in enumerate(ODD_TEXTS):
        assert ids[at[i] : at[i + 1]].tolist() == library.encode_ordinary(text or "")
        assert data[to[i] : to[i + 1]].tobytes() == (text or "").encode()


@settings(deadline=None, max_examples=80)
@given(st.lists(st.text(st.sampled_from("aé\n\t ' s1.日 "), max_size=30), min_size=1, max_size=5))
def test_bpe_matches_on_any_spacing(codec, texts):
    own, library = codec
    ids, at = own.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])] == [library.encode_ordinary(t) for t in texts]


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text(st.sampled_from("'stremvld  \n\u3000x1é.") | st.characters(exclude_categories=["Cs"]), max_size=12), max_size=5))
def test_only_matches_of_the_split_pattern_are_encoded_and_each_once(texts):
    handed = []

    def encode(pieces):
        handed.extend(pieces)
        return [list(piece) for piece in pieces]  # a byte is its own id

    ids, at = PretokenEncoder(encode).encode(pa.array(texts, pa.string()))
    assert sorted(handed) == sorted({piece.encode() for text in texts for piece in regex.findall(SPLIT_PATTERN, text)})
    assert [bytes(ids[a:b].tolist()).decode() for a, b in zip(at[:-1], at[1:])] == texts


def test_encoded_documents_decode_to_their_texts(spark, ranks):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, ids string")
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks)
    assert {r.doc_id: bytes(r.text_bytes).decode() for r in decoded.collect()} == {i: t or "" for i, t in enumerate(ODD_TEXTS)}
    assert byte_bpe.token_digests(docs.limit(0), ranks).collect() == []


def test_token_files_hold_all_ids_in_order(spark, scratch_dir):
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        content = file.read()
    rows = [(i * 7 % 101, t, 0) for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(5)
    token_files.write_token_files(docs, content, f"{scratch_dir}/files")
    library = Tokenizer.from_str(content)
    library.encode_special_tokens = True
    ids = {d: [*library.encode(t or "", add_special_tokens=False).ids, 0] for d, t, _ in rows}
    starts = dict(zip(sorted(ids), np.cumsum([0] + [len(ids[d]) for d in sorted(ids)])))
    read = token_files.read_token_ids(spark, f"{scratch_dir}/files").collect()
    assert {r.doc_id: (r.start, r.ids) for r in read} == {d: (starts[d], ids[d]) for d in ids}
    for r in token_files.read_token_digests(spark, f"{scratch_dir}/files").collect():
        assert (r.n_tokens, r.ids_crc32) == (len(ids[r.doc_id]), zlib.crc32(np.array(ids[r.doc_id], "<u4").tobytes()))


def test_token_files_of_no_documents(spark, scratch_dir):
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), file.read(), f"{scratch_dir}/none")
    assert token_files.read_token_digests(spark, f"{scratch_dir}/none").collect() == []


def test_texts_without_spaces_leave_no_memory_behind(codec):
    """Each made-up passage is one long word that never comes again."""
    own, _ = codec
    rng = np.random.default_rng(1)

    def encode_new_passages() -> int:
        for _ in range(3):
            own.encode(pa.array(["".join(map(chr, rng.integers(0x4E00, 0x9000, 2000))) for _ in range(50)]))
        return tracemalloc.get_traced_memory()[0]

    tracemalloc.start()
    before = encode_new_passages()
    after = [encode_new_passages() for _ in range(3)][-1]
    tracemalloc.stop()
    assert after - before < 100_000
