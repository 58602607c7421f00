import hashlib
import itertools
import re
from collections import defaultdict

from pyspark.sql import functions as F

from parcelmood.llm import exact_dedup, queries, sql
from parcelmood.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    collect_without_conflicting_columns,
)


def expected_groups(rows):
    groups = defaultdict(set)
    for doc_id, text, *_ in rows:
        groups[text or ""].add(doc_id)
    for text, ids in groups.items():
        keep_id = max(ids - {None}, default=None)
        yield from (
            (
                member_id,
                keep_id,
                len(ids),
                member_id == keep_id,
                hashlib.sha256(text.encode()).hexdigest(),
            )
            for member_id in ids
        )


def test_exact_duplicate_groups_match_reference_sql(spark, small_tables):
    assert_matches_sql(
        queries.exact_duplicate_groups(spark, small_tables),
        sql.EXACT_DUPLICATE_GROUPS,
        small_tables,
    )


def test_groups_edge_case_documents_by_text(odd_documents):
    actual = (
        find_exact_duplicates(odd_documents, block_bytes=4096)
        .drop("identity")
        .collect()
    )
    assert_same_rows(actual, expected_groups(EDGE_CASE_DOCUMENTS))


def test_keeps_one_row_per_distinct_text(odd_documents):
    deduplicated = collect_without_conflicting_columns(
        drop_exact_duplicates(odd_documents, block_bytes=2**17)
    )
    dropped_keys = {(1, "a"), (7, "c"), (-(2**63), "")}
    assert_same_rows(
        deduplicated,
        {
            row
            for row in EDGE_CASE_DOCUMENTS
            if (row[0], row[3]) not in dropped_keys and any(row)
        },
    )


def test_value_ids_stay_distinct_when_all_hashes_collide(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_FREQUENT_BUCKET", 1)
    texts = [
        "".join(chars)
        for length in range(9)
        for chars in itertools.product("a\x00", repeat=length)
    ]
    rows = list(enumerate(texts * 2))
    actual = (
        find_exact_duplicates(create_documents_df(spark, rows), block_bytes=1)
        .drop("identity")
        .collect()
    )
    assert_same_rows(actual, expected_groups(rows))


def test_id_assignment_spreads_skewed_group_across_partitions_without_python_udfs(
    spark, many_tasks, capsys
):
    rows = [(n, "the same again" if n % 3 else f"text {n}") for n in range(3000)]
    documents_df = create_documents_df(spark, rows)
    value_ids_df = exact_dedup._assign_value_ids(
        exact_dedup._blocks(documents_df, 16), level=0
    )
    assert (
        max(
            count
            for _, count in value_ids_df.where("name > 0")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        < 600
    )
    value_ids_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    assert_same_rows(
        find_exact_duplicates(documents_df, block_bytes=8).drop("identity").collect(),
        expected_groups(rows),
    )


def test_empty_input_returns_no_rows(no_documents):
    assert (
        collect_without_conflicting_columns(drop_exact_duplicates(no_documents)) == []
    )
