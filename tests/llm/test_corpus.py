import re

from pyspark.sql import functions as F

from parcelmood.llm.corpus import select_documents, text_hash
from tests.llm.made_up import create_documents_df, collect_without_conflicting_columns


def deduplicate_documents(documents):
    key_columns = {"doc_id": F.col("doc_id"), "text_hash": text_hash()}
    distinct_keys = (
        documents.withColumns(key_columns)
        .select(*key_columns, F.lit(1).alias("copies"))
        .distinct()
    )
    return select_documents(documents, distinct_keys, key_columns)


def test_deduplication_keeps_same_row_regardless_of_input_order(spark):
    rows = [(1, "again", lang, "a") for lang in ("de", "en", "fr")]
    for input_rows in (rows, rows[::-1]):
        assert (
            collect_without_conflicting_columns(
                deduplicate_documents(
                    create_documents_df(spark, input_rows).coalesce(1)
                )
            )
            == rows[:1]
        )


def test_duplicates_are_dropped_before_shuffle(odd_documents, many_tasks, capsys):
    deduplicate_documents(odd_documents).explain()
    assert re.search(
        r"Exchange hashpartitioning\(identity.*\n.*WindowGroupLimit.*Partial",
        capsys.readouterr().out,
    )
