"""Tests for byte-pair encoding, using the tokenizers library as the reference."""

import hashlib
import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelstats.llm import bpe, jobs
from reelstats.llm.bpe.transducer import Transducer, compile_transducer
from reelstats.llm.ragged import Ragged
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    column,
    make_documents_df,
    generate_text,
    read_sample_rows,
    get_tokenizer_path,
)
from tests.support import assert_rows_equal, make_df

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\u00a0",
    "'s",
    "'",
    "the",
    "É",
    "e\u0301",
    "12",
    "<|endoftext|>",
    "!",
]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def coders(request):
    path = get_tokenizer_path(request.param)
    return bpe.Vocabulary.from_file(path), Tokenizer.from_file(path)


def assert_matches_library(coders, texts):
    vocabulary, reference = coders
    expected = [
        item.ids for item in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = vocabulary.encode(pa.array(texts))
    assert [row.tolist() for row in ids] == expected
    decoded = reference.decode_batch(expected, skip_special_tokens=False)
    assert vocabulary.decode(ids).to_pylist() == decoded


def test_matches_library_on_edge_case_and_long_texts(coders):
    assert_matches_library(
        coders, [*EDGE_CASE_TEXTS[1:], generate_text(1, 50_000), "xy" * 20_000]
    )
    assert_matches_library(coders, ["", ""])


def test_matches_library_on_latin_and_whitespace_characters_in_every_position(coders):
    code_points = [
        *range(0x320),
        0x1680,
        0x180E,
        *range(0x2000, 0x2070),
        0x3000,
        0xFEFF,
    ]
    assert_matches_library(
        coders, ["a{0}b {0}  {0}1{0}!{0}{0} x".format(chr(c)) for c in code_points]
    )


@settings(max_examples=150)
@given(st.lists(TEXT_STRATEGY, min_size=1))
def test_matches_library_on_arbitrary_text(coders, texts):
    assert_matches_library(coders, texts)


def test_decode_matches_library_on_unknown_ids_and_invalid_utf8(coders):
    vocabulary, reference = coders
    rows = [[158, 64, 99_999], [], [4_000_000_000]]
    decoded = vocabulary.decode(Ragged.of_lists(rows)).to_pylist()
    assert decoded == reference.decode_batch(rows, skip_special_tokens=False)


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(Path(get_tokenizer_path("byte_bpe_50k.json")).read_text())
    with pytest.raises(ValueError, match="not supported"):
        bpe.Vocabulary(config | {"normalizer": {"type": "NFKC"}})


@settings(max_examples=100)
@given(
    st.dictionaries(
        st.text("abé", max_size=5).map(str.encode), st.lists(st.integers(0, 2))
    ),
    st.lists(st.text("abé", max_size=6).map(str.encode)),
)
def test_transducer_lookup_matches_dict_lookup(entries, extra_words):
    words = [*extra_words, *entries]
    hit_indices, ids = Transducer(compile_transducer(entries)).look_up(
        Ragged.of_lists(words, np.uint8)
    )
    assert hit_indices.tolist() == [
        i for i, word in enumerate(words) if word in entries
    ]
    assert [row.tolist() for row in ids] == [entries[words[i]] for i in hit_indices]


def test_memory_mapped_transducer_shares_suffixes(tmp_path):
    entries = {stem + b"ing": [stem[0], 7] for stem in (b"k", b"r", b"s", b"w")}
    (tmp_path / "lexicon").write_bytes(compile_transducer(entries))
    lexicon = Transducer.memory_mapped(str(tmp_path / "lexicon"))
    assert lexicon.num_states == 6
    assert lexicon.look_up(Ragged.of_lists([b"ring"], np.uint8))[1][0].tolist() == [
        ord("r"),
        7,
    ]


def test_lexicon_contains_most_frequent_words_and_is_used_by_encode(spark):
    vocabulary = bpe.Vocabulary.from_file(get_tokenizer_path("word_bpe_49k.json"))
    docs = make_documents_df(spark, ["dog cat Dog", "bee cat ant"])
    lexicon = Transducer(bpe.build_lexicon(docs, vocabulary, max_words=3))
    hit_indices, _ = lexicon.look_up(
        Ragged.of_lists([b"ant", b"bee", b"cat", b"dog"], np.uint8)
    )
    assert hit_indices.tolist() == [0, 2, 3]
    stub_lexicon = compile_transducer({b"dog": [1, 2], b"cat": [3]})
    ids = column(bpe.encode(docs, vocabulary, stub_lexicon), "ids")[0]
    assert np.frombuffer(ids, "<u4").tolist() == [1, 2, 3, 1, 2]


def test_byte_level_round_trip_preserves_text(spark):
    vocabulary = bpe.Vocabulary.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    docs = make_documents_df(spark, EDGE_CASE_TEXTS)
    encoded = bpe.encode(
        docs, vocabulary, bpe.build_lexicon(docs, vocabulary, max_words=20)
    )
    assert column(bpe.decode(encoded, vocabulary), "decoded") == [
        t or "" for t in EDGE_CASE_TEXTS
    ]
    assert_rows_equal(
        bpe.decode(make_df(spark, "ids binary", [(None,)]), vocabulary), [(None, "")]
    )


def test_job_digests_match_library(spark, sample):
    reference = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))

    def build_expected_row(doc: dict) -> tuple:
        ids = reference.encode(doc["text"], add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False).encode()
        digests = [
            hashlib.sha256(data).hexdigest() for data in (np.array(ids, "<u4"), decoded)
        ]
        return doc["doc_id"], len(ids), *digests

    assert_rows_equal(
        jobs.bpe_round_trip(spark, sample),
        map(build_expected_row, read_sample_rows("documents")),
    )
