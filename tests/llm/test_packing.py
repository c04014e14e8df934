"""Test that packing uses each token once, without gaps, in a near-minimal number of sequences."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelstats.llm import jobs, packing
from reelstats.llm.packing.patterns import PackingPattern, plan_patterns
from tests.llm.texts import read_sample_rows, get_tokenizer_path
from tests.support import assert_rows_equal, make_df, collect_rows


def pack_ids(*ids: int) -> bytes:
    return np.array(ids, "<u4").tobytes()


def count_gapless_sequences(
    placements: list[tuple[int, int, int]], capacity: int
) -> int:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=300)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9) | st.integers(1, 10**12)))
def test_patterns_use_each_piece_once(counts):
    packed_counts = Counter()
    for lengths, copies in plan_patterns(counts, 40):
        assert 0 < sum(lengths) <= 40 and copies > 0
        for length in lengths:
            packed_counts[length] += copies
    assert packed_counts == counts


def test_fills_gaps_with_up_to_three_pieces_then_falls_back_to_best_fit():
    assert plan_patterns({70: 2, 30: 2}, 100) == [PackingPattern((70, 30), 2)]
    assert plan_patterns({60: 1, 39: 1, 25: 1, 15: 1}, 100) == [
        ((60, 25, 15), 1),
        ((39,), 1),
    ]
    assert plan_patterns({55: 1, 20: 1, 14: 1, 11: 1}, 100) == [((55, 20, 14, 11), 1)]
    assert sorted(plan_patterns({80: 1, 60: 1, 19: 1}, 100)) == [
        ((60,), 1),
        ((80, 19), 1),
    ]


def test_gap_filling_is_limited_by_available_pieces():
    assert sorted(plan_patterns({60: 2, 20: 3}, 100)) == [
        ((60, 20), 1),
        ((60, 20, 20), 1),
    ]


@pytest.mark.parametrize("typical", [30, 200, 500])
def test_large_histograms_pack_close_to_lower_bound(typical):
    lengths = (
        np.random.default_rng(1).lognormal(math.log(typical), 0.8, 200_000).astype(int)
    )
    counts = {
        length: n * 10**5
        for length, n in Counter((lengths % 1024 + 1).tolist()).items()
    }
    patterns = plan_patterns(counts, 1024)
    lower_bound = sum(length * n for length, n in counts.items()) / 1024
    assert sum(copies for _, copies in patterns) <= 1.005 * lower_bound
    assert len(patterns) < 4 * 1024


def test_splits_only_long_documents_with_remainder_first(spark):
    rows = [
        (0, None),
        (1, pack_ids(5, 6)),
        (2, pack_ids(5, 6, 7)),
        (3, pack_ids(*range(5))),
    ]
    pieces_df = packing.cut_pieces(
        make_df(spark, "doc_id long, ids binary", rows), 3, end_id=9
    )
    assert_rows_equal(
        pieces_df.select("doc_id", "piece", "start", "length", "ids"),
        [
            (0, 0, 0, 1, pack_ids(9)),
            (1, 0, 0, 3, pack_ids(5, 6, 9)),
            (2, 0, 0, 1, pack_ids(5)),
            (2, 1, 1, 3, pack_ids(6, 7, 9)),
            (3, 0, 0, 3, pack_ids(0, 1, 2)),
            (3, 1, 3, 3, pack_ids(3, 4, 9)),
        ],
    )


def test_assemble_sequences_concatenates_token_ids(spark):
    docs_df = make_df(
        spark, "doc_id long, ids binary", [(1, pack_ids(7)), (2, pack_ids(4, 5))]
    )
    packed_df = packing.pack_pieces(packing.cut_pieces(docs_df, 5, end_id=9), 5)
    assert_rows_equal(
        packing.assemble_sequences(packed_df), [(0, pack_ids(4, 5, 9, 7, 9), [0, 3])]
    )


def test_skewed_lengths_and_duplicate_rows_get_distinct_placements(
    spark, like_a_cluster
):
    rows = [(i, 0, 4) for i in range(300)] + [(None, 0, 3)] * 50 + [(7, 0, 2)] * 150
    packed_df = packing.pack_pieces(
        make_df(spark, "doc_id long, piece int, length long", rows), 10
    )
    placements = collect_rows(packed_df.select("sequence_id", "offset", "length"))
    assert len(placements) == 500 and count_gapless_sequences(placements, 10) <= 167


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 10"):
        packing.pack_pieces(
            make_df(spark, "doc_id long, piece int, length long", [(1, 0, 11)]), 10
        )


def test_job_matches_reference_tokenizer(spark, sample):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    expected = []
    for doc in read_sample_rows("documents"):
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids + [2]
        for piece, end in enumerate(reversed(range(len(ids), 0, -1024))):
            start = max(0, end - 1024)
            checksum = zlib.crc32(pack_ids(*ids[start:end]))
            expected.append((doc["doc_id"], piece, start, end - start, checksum))
    rows = collect_rows(jobs.packed_sequences(spark, sample))
    assert_rows_equal([row[:5] for row in rows], expected)
    num_sequences = count_gapless_sequences(
        [(row[5], row[6], row[3]) for row in rows], 1024
    )
    assert num_sequences <= 1.01 * sum(row[3] for row in rows) / 1024
