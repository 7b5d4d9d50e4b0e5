import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from riskloom.llm.components import connected_components
from riskloom.llm.near_duplicates import NearDuplicates
from riskloom.llm.shingle_weights import ShingleWeights
from riskloom.llm.weighted_minhash import WeightedMinHash
from riskloom.session import ship_package
from riskloom.sources.reports import create_small_dataframe
from tests.llm.corpus import (
    replace_words,
    generate_text,
    table,
    with_clashing_columns,
    split_words,
)


def tf_idf(texts):
    shingles = {}
    for text in texts:
        words = split_words(text.lower())
        shingles[text] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words
        )
    doc_frequencies = Counter(
        shingle for counts in shingles.values() for shingle in counts
    )
    idf = {
        shingle: 1 + math.log(1.01 / (n / len(shingles) + 0.01))
        for shingle, n in doc_frequencies.items()
    }
    return {
        text: {shingle: n * idf[shingle] for shingle, n in counts.items()}
        for text, counts in shingles.items()
    }


def weighted_jaccard(a, b):
    overlap = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
    return overlap and overlap / (sum(a.values()) + sum(b.values()) - overlap)


def brute_force_near_duplicates(rows):
    vectors = tf_idf({text or "" for _, text in rows})
    clusters = {text: {text} for text in vectors}
    for a, b in combinations(vectors, 2):
        if (
            clusters[a] is not clusters[b]
            and weighted_jaccard(vectors[a], vectors[b]) >= 0.8
        ):
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    for doc_id, text in rows:
        member_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") in clusters[text or ""]
        ]
        canonical_id = min(
            (other_id for other_id in member_ids if other_id is not None), default=None
        )
        yield doc_id, canonical_id, len(member_ids), doc_id == canonical_id


def make_near_duplicate_rows():
    rng = random.Random(1)
    base_text = generate_text("base", 200)
    long_text = generate_text("long", 30_000)
    passage = generate_text("passage", 80)
    chain_words = generate_text("chain", 400).split()
    texts = [
        *[
            replace_words(
                base_text,
                rng.sample(range(200), rng.randint(1, 6)),
                rng.choice(["x", "y"]),
            )
            for _ in range(120)
        ],
        *[" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)],
        *[f"{passage} {generate_text(n, 40)}" for n in range(20)],
        *[generate_text(100 + n) for n in range(20)],
        *[generate_text("hot")] * 100,
        *[
            long_text,
            replace_words(long_text, {29_990}, "x"),
            " ".join(long_text.split()[:15_000]),
            generate_text(100).upper(),
        ],
        *[None, "", " \n", "two words", "Two  Words", "two others"],
    ]
    return [
        *enumerate(texts),
        (None, generate_text(101)),
        (None, generate_text("no id")),
        (900, generate_text("twice")),
        (900, generate_text("twice")),
    ]


ROWS = make_near_duplicate_rows()


@pytest.fixture(scope="module")
def expected():
    return Counter(brute_force_near_duplicates(ROWS))


def test_clusters_match_brute_force_with_small_blocks_and_tiles(spark, expected):
    deduplicator = NearDuplicates(
        weights=ShingleWeights(block_bytes=60_000), tile_size=5_000
    )
    assert (
        Counter(map(tuple, deduplicator.classes(table(spark, ROWS)).collect()))
        == expected
    )
    assert {1, 2, 38, 100} <= {size for _, _, size, _ in expected}


def test_drop_keeps_one_row_per_cluster_and_preserves_clashing_columns(spark, expected):
    docs_df = with_clashing_columns(table(spark, ROWS), "document", "digest", "node")
    deduplicated_df = NearDuplicates().drop(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        row[0] for row in expected if row[3]
    )


def test_weights_use_exact_document_frequencies(spark):
    ship_package(spark)
    vectors = tf_idf({text or "" for _, text in ROWS})
    texts_df = table(spark, ROWS).selectExpr("coalesce(text, '') AS text")
    actual = (
        ShingleWeights(block_bytes=100_000)
        .vectors(texts_df, len(vectors), 1_000_000)
        .select("weight")
        .collect()
    )
    expected_weights = sorted(
        sum(vector.values()) for vector in vectors.values() if vector
    )
    assert sorted(row.weight for row in actual) == pytest.approx(
        expected_weights, rel=1e-6
    )


@pytest.mark.parametrize("scale", [0.3, 0.8, 1.0])
def test_minhash_collision_rate_approximates_weighted_jaccard(scale):
    rng = np.random.default_rng(0)
    shingles = rng.integers(0, 2**64, 700, np.uint64)
    a = rng.uniform(1, 9, 700).astype(np.float32)
    b = (a * scale * rng.uniform(0.7, 1.3, 700)).astype(np.float32)
    minhash = WeightedMinHash(bands=400, rows=5)
    collision_rate = np.mean(
        minhash.samples(shingles, a) == minhash.samples(shingles[::-1], b[::-1])
    )
    assert collision_rate == pytest.approx(
        np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.035
    )


def test_connected_components_of_chain_and_star_graphs(spark, tmp_path):
    chain = random.Random(0).sample(range(12), 12)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(100, 500)],
        (50, 50),
    ]
    components_df = connected_components(
        create_small_dataframe(spark, edges, "a long, b long"), str(tmp_path)
    )
    assert dict(components_df.collect()) == dict.fromkeys(chain, 0) | dict.fromkeys(
        [*range(100, 500), 999], 100
    )


def test_empty_input_returns_no_rows(spark):
    assert NearDuplicates().classes(table(spark, [])).collect() == []


def test_corpus_without_words_clusters_only_exact_duplicates(spark):
    actual = (
        NearDuplicates().classes(table(spark, [(1, None), (2, ""), (3, " ")])).collect()
    )
    assert sorted(map(tuple, actual)) == [
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 1, True),
    ]
