"""Near-duplicate classes against comparing every pair."""

import itertools
import random
import re
from collections import Counter
from fractions import Fraction
from unittest import mock

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelstats.llm import dedup, jobs
from reelstats.llm.dedup import alignment, links
from reelstats.llm.dedup.similarity import hash_words
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows_equal, make_df

SEQUENCE_STRATEGY = st.lists(st.integers(0, 2), max_size=30)


def edit_distance(left: list, right: list) -> int:
    steps = np.arange(len(right) + 1)
    right = np.array(right)
    row = steps
    for number, symbol in enumerate(left, 1):
        row = np.append(number, np.minimum(row[:-1] + (right != symbol), row[1:] + 1))
        row = np.minimum.accumulate(row - steps) + steps
    return int(row[-1])


def reference_duplicate_clusters(texts: list[str | None]) -> list[tuple]:
    words = [
        re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").lower()) for t in texts
    ]
    bags = [Counter(zip(*(each[i:] for i in range(5)))) for each in words]
    sets = [
        {hash((shingle, n)) for shingle in bag for n in range(bag[shingle])}
        for bag in bags
    ]
    labels = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        linked = (words[a] or texts[a] or "") == (words[b] or texts[b] or "")
        if not linked and labels[a] != labels[b] and not sets[a].isdisjoint(sets[b]):
            content = Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
            longer = max(len(words[a]), len(words[b]))
            linked = (
                content >= Fraction(4, 5)
                and 5 * edit_distance(words[a], words[b]) <= longer
            )
        if linked:
            kept, merged = sorted([labels[a], labels[b]])
            labels = [kept if label == merged else label for label in labels]
    return [(key, label, labels.count(label)) for key, label in enumerate(labels)]


def mutate_text(text: str, seed: int, edits: int) -> str:
    generator = random.Random(seed)
    words = text.split()
    for number in range(edits):
        place = generator.randrange(len(words))
        words[place : place + generator.randrange(3)] = [f"new{seed}x{number}"]
    return " ".join(words)


def cluster_and_count_comparisons(spark, texts: list[str]) -> tuple:
    """The classes, and how many pairs of texts were compared to find them."""
    with mock.patch.object(links, "_verified", wraps=links._verified) as verified:
        classes = dedup.near_duplicate_classes(make_documents_df(spark, texts))
    pairs = [
        call.args[0].select("node", "other").distinct()
        for call in verified.call_args_list
    ]
    return classes, sum(each.count() for each in pairs)


def buckets(text: str) -> set[int]:
    shingles = dedup.Similarity().shingles(hash_words(pa.array([text]))[0])
    return set(dedup.OrderMinHash().buckets(shingles))


@settings(max_examples=400)
@given(SEQUENCE_STRATEGY, SEQUENCE_STRATEGY, st.data())
def test_banded_alignment_agrees_with_the_full_matrix(left, right, data):
    distance = edit_distance(left, right)
    band = data.draw(st.integers(abs(len(left) - len(right)), distance + 1))
    with mock.patch.multiple(alignment, _BLOCK_COLUMNS=3, _NARROWEST_BAND=1):
        bound = alignment.banded_edit_distance(left, right, band)
        assert bound == distance or band < distance < bound
        assert alignment.within_edit_distance(left, right, distance)
        assert not alignment.within_edit_distance(left, right, distance - 1)


def test_sketches_notice_order_and_repetition():
    first = generate_text(1, 300)
    second = generate_text(2, 300)
    original = buckets(f"{first} {second}")
    assert len(original & buckets(mutate_text(f"{first} {second}", 1, 1))) > 24
    assert len(original & buckets(f"{second} {first}")) < 5
    assert not buckets("a b c d e f " * 20) & buckets("a b c d e f " * 200)


def test_pairs_at_the_threshold_share_a_bucket():
    for seed, shingles in enumerate([5, 10, 30, 35, 100, 500] * 40):
        words = generate_text(seed, shingles + 4).split()
        assert buckets(" ".join(words)) & buckets(" ".join(words[shingles // 5 :]))


def test_chains_borderline_copies_and_odd_texts(spark, like_a_cluster):
    chain = itertools.accumulate(
        range(25), lambda t, i: mutate_text(t, i, 3), initial=generate_text(1, 200)
    )
    borderline = [
        mutate_text(generate_text(2, 150), seed, 1 + seed % 4) for seed in range(70)
    ]
    windows = [
        " ".join(generate_text(3, 400).split()[i * i // 4 :][:104]) for i in range(33)
    ]
    swapped = [
        f"{generate_text(4, 200)} {generate_text(5, 200)}",
        f"{generate_text(5, 200)} {generate_text(4, 200)}",
    ]
    long = [
        generate_text(6, 9000),
        mutate_text(generate_text(6, 9000), 1, 60),
        f"{generate_text(6, 6000)} {generate_text(7, 3000)}",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE!",
        "?",
        "?",
        *chain,
        *borderline,
        *windows,
        *swapped,
        *long,
    ]
    random.Random(1).shuffle(texts)
    assert_rows_equal(
        dedup.near_duplicate_classes(make_documents_df(spark, texts)),
        reference_duplicate_clusters(texts),
    )


def test_large_groups_and_a_common_passage_are_not_compared_in_pairs(spark):
    near = [generate_text(1, 200)] + [
        mutate_text(generate_text(1, 200), seed, 2) for seed in range(599)
    ]
    quoting = [
        f"{generate_text(1000 + seed, 20)} {generate_text(2, 100)}"
        for seed in range(600)
    ]
    classes, num_compared = cluster_and_count_comparisons(
        spark, near + [generate_text(3, 80)] * 600 + quoting
    )
    expected = [
        (i, i // 600 * 600, 600) if i < 1200 else (i, i, 1) for i in range(1800)
    ]
    assert_rows_equal(classes, expected)
    assert num_compared < 5 * 1200


def test_a_crowd_around_the_threshold_is_connected_from_a_part_of_its_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(links, "MIN_PAIRS_PER_STEP", 1)
    monkeypatch.setattr(links, "MATCHES_PER_PAIR", 5)
    texts = [mutate_text(generate_text(1, 160), seed, 2) for seed in range(400)]
    classes, num_compared = cluster_and_count_comparisons(spark, texts)
    assert_rows_equal(classes, reference_duplicate_clusters(texts))
    assert num_compared < 400 * 399 / 2 / 3


def test_one_whole_row_of_each_class_stays(spark):
    first = generate_text(1, 90)
    second = generate_text(2, 90)
    third = generate_text(3, 90)
    kept = [(3, first, "a"), (3, second, None), (None, third, "b")]
    copies = [kept[0], kept[2], (None, first, "c"), (9, mutate_text(second, 1, 1), "d")]
    docs = make_df(spark, "doc_id long, text string, class_id string", copies + kept)
    assert_rows_equal(dedup.drop_near_duplicates(docs), kept)
    classes = (
        [(3, 3, 3)] * 2 + [(None, 3, 3), (3, 3, 2), (9, 3, 2)] + [(None, None, 2)] * 2
    )
    assert_rows_equal(dedup.near_duplicate_classes(docs), classes)


def test_no_documents_give_no_classes(spark):
    assert_rows_equal(dedup.near_duplicate_classes(make_documents_df(spark, [])), [])


def test_the_job_finds_the_classes_of_the_sample(spark, sample):
    docs = sorted(read_sample_rows("documents"), key=lambda doc: doc["doc_id"])
    expected = reference_duplicate_clusters([doc["text"] for doc in docs])
    assert_rows_equal(
        jobs.near_duplicates(spark, sample), [row[:2] for row in expected]
    )
