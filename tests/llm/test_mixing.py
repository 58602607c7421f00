from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelmood.llm import mixing, queries
from parcelmood.llm.mixing import (
    MixConfig,
    cyclic_weights,
    plan_source_mix,
    build_mixed_blocks,
    build_mixed_documents,
    named_weights,
    permute_index,
)
from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    collect_without_conflicting_columns,
)

# Each word encodes its document ID and its position in that document.
NUMBERED_DOCUMENTS = [
    (
        n,
        " ".join(f"{n}:{position}" for position in range(n % 23)),
        None,
        "aaabbc"[n % 6],
    )
    for n in range(600)
]
SMALL_BLOCKS_RECIPE = MixConfig(
    named_weights({"a": 1, "b": 3}), block_words=8, shard_blocks=20
)


def expected_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sources)}
    targets = {}
    while True:
        words_per_weight = Fraction(
            sum(source_sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if words_per_weight * weight > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            del weights[source]


def assert_meets_targets(report, rows):
    document_sizes = []
    source_sizes = Counter()
    sampled_words = Counter()
    for doc_id, text, source in rows:
        document_sizes.append((doc_id, len((text or "").encode().split()), source))
        source_sizes[source] += document_sizes[-1][1]
    targets = expected_targets(source_sizes)
    expected = [
        (doc_id, size, source_sizes[source], float(targets[source]))
        for doc_id, size, source in document_sizes
    ]
    assert_same_rows([row[:4] for row in report], expected)
    for row in report:
        sampled_words[row.source] += row.taken
        assert 0 <= row.taken <= 3 * row.size
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_source_mix_meets_per_source_targets(spark, tiny_tables, given_documents):
    rows = [(row["doc_id"], row["text"], row["source"]) for row in given_documents]
    assert_meets_targets(queries.source_mix(spark, tiny_tables).collect(), rows)


def test_caps_edge_case_sources_at_three_epochs_and_redistributes_excess(
    odd_documents, many_tasks
):
    report = plan_source_mix(odd_documents, queries.MIX_RECIPE).documents.collect()
    assert_meets_targets(
        report,
        [(doc_id, text, source) for doc_id, text, _, source in EDGE_CASE_DOCUMENTS],
    )


def test_blocks_hold_contiguous_words_and_exhaust_source_before_repeating(spark):
    blocks = build_mixed_blocks(
        create_documents_df(spark, NUMBERED_DOCUMENTS), SMALL_BLOCKS_RECIPE
    ).collect()
    assert sorted(row.shard * 20 + row.slot for row in blocks) == list(
        range(len(blocks))
    )
    assert sum(len(row.words) != 8 for row in blocks) <= 4
    word_counts_by_source = defaultdict(Counter)
    for row in blocks:
        word_counts_by_source[row.source].update(row.words)
        words = [tuple(map(int, word.split(":"))) for word in row.words]
        assert all(
            next_word == (doc_id, position + 1) or next_word[1] == 0
            for (doc_id, position), next_word in zip(words, words[1:])
        )
    assert {
        source: set(counts.values()) for source, counts in word_counts_by_source.items()
    } == {"a": {1}, "b": {2, 3}}
    source_a_blocks_per_shard = np.bincount(
        [row.shard for row in blocks if row.source == "a"]
    )[:-1]
    assert source_a_blocks_per_shard.mean() == pytest.approx(20 / 4, abs=0.2)
    assert source_a_blocks_per_shard.var() == pytest.approx(20 * 1 / 4 * 3 / 4, rel=0.6)


def test_document_mix_is_deterministic_and_follows_weights(spark):
    documents_df = create_documents_df(spark, NUMBERED_DOCUMENTS)
    report = plan_source_mix(
        documents_df.repartition(5), SMALL_BLOCKS_RECIPE
    ).documents.collect()
    mixed = collect_without_conflicting_columns(
        build_mixed_documents(documents_df.coalesce(1), SMALL_BLOCKS_RECIPE)
    )
    assert Counter(mixed) == Counter(
        {NUMBERED_DOCUMENTS[row.doc_id]: row.copies for row in report}
    )
    words_per_source = Counter(
        source for _, text, _, source in mixed for _ in text.split()
    )
    assert words_per_source["b"] / words_per_source.total() == pytest.approx(
        0.75, abs=0.03
    )


def test_documents_with_same_id_source_and_size_are_not_merged(spark):
    rows = [
        (doc_id, f"{n}:0 {n}:1", None, "a")
        for n, doc_id in enumerate([None, None, None, 1, 1])
    ]
    rows.append(rows[-1])
    documents_df = create_documents_df(spark, rows)
    single_epoch_config = MixConfig(cyclic_weights(1), block_words=3)
    assert Counter(
        collect_without_conflicting_columns(
            build_mixed_documents(documents_df, single_epoch_config)
        )
    ) == Counter(rows)
    word_counts = Counter(
        word
        for row in build_mixed_blocks(documents_df, single_epoch_config).collect()
        for word in row.words
    )
    assert word_counts == Counter(word for row in rows for word in row[1].split())


def test_slot_assignment_spreads_large_source_across_partitions(spark):
    counts_df = spark.range(40).selectExpr(
        "id AS shard", "'=a' AS source_key", "20L AS count"
    )
    sources_df = counts_df.limit(1).selectExpr(
        "source_key", "6400L AS source_size", "6400L AS quota", "800L AS blocks"
    )
    slots = (
        mixing._assign_slots(counts_df, sources_df, SMALL_BLOCKS_RECIPE)
        .select("block", F.spark_partition_id())
        .collect()
    )
    assert sorted(block for block, _ in slots) == list(range(800))
    assert max(Counter(partition_id for _, partition_id in slots).values()) <= 800 / 3


def test_permutations_are_bijective_and_differ_by_key(spark):
    cases_df = spark.range(1, 40).selectExpr(
        "id AS size", "explode(sequence(0, id - 1)) AS index"
    )
    permuted_columns = [
        permute_index(F.col("index"), F.col("size"), F.lit(key)) for key in (1, 2)
    ]
    rows = cases_df.select("size", "index", *permuted_columns).collect()
    assert (
        {row[:2] for row in rows}
        == {row[::2] for row in rows}
        == {row[::3] for row in rows}
    )
    assert np.mean([row[1] == row[2] or row[2] == row[3] for row in rows]) < 0.15


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_handles_corpus_without_words(spark, rows):
    report_df = plan_source_mix(
        create_documents_df(spark, rows), MixConfig(cyclic_weights(1))
    ).documents
    assert report_df.drop("text_hash").collect() == [(1, 0, 0, 0.0, 0, 0, None)] * len(
        rows
    )


def test_rejects_invalid_mix_config():
    with pytest.raises(ValueError, match="must"):
        replace(SMALL_BLOCKS_RECIPE, block_words=0)
