import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelmood.llm import elias_fano, queries
from parcelmood.llm.token_files import TokenShard, read_token_files, write_token_files
from tests.comparison import assert_same_rows
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, create_documents_df


def expected_documents(rows, tokenizer, end_id):
    token_arrays = [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id], "<u4"
        )
        for _, text in rows
    ]
    offsets = accumulate(map(len, token_arrays), initial=0)
    return [
        (doc_id, offset, len(ids), ids.tobytes())
        for (doc_id, _), offset, ids in zip(rows, offsets, token_arrays)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.one_of(st.integers(0, 40), st.integers(0, 2**64 - 1))).map(sorted),
    st.integers(1, 90),
    st.data(),
)
def test_elias_fano_select_decodes_any_slice(values, repeats, data):
    values = np.repeat(np.array(values, np.uint64), repeats)
    encoded = elias_fano.EliasFano(elias_fano.encode(values))
    start, stop = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    assert len(encoded) == len(values)
    assert encoded.select(start, stop).tolist() == values[start:stop].tolist()


def test_elias_fano_overhead_is_about_two_bits_per_offset():
    offsets = np.random.default_rng(0).integers(1, 2048, size=50_000).cumsum()
    assert 8 * len(elias_fano.encode(offsets)) / len(offsets) < np.log2(1024) + 2.2


def test_elias_fano_rejects_descending_values_and_out_of_range_index():
    with pytest.raises(ValueError, match="ascending"):
        elias_fano.encode(np.array([2, 1]))
    with pytest.raises(IndexError):
        elias_fano.EliasFano(elias_fano.encode(np.array([1, 2])))[2]


def test_stored_token_ids_round_trip(
    spark, tiny_tables, given_documents, tokenizer, many_tasks
):
    expected = expected_documents(
        [(row["doc_id"], row["text"]) for row in given_documents], tokenizer, 2
    )
    actual = queries.stored_token_ids(spark, tiny_tables).collect()
    assert_same_rows(actual, [(*row, zlib.crc32(ids)) for *row, ids in expected])


@pytest.mark.parametrize("end_id", [2, 70_000], ids=["16 bits", "32 bits"])
def test_edge_case_documents_round_trip_in_sorted_order(
    spark, odd_documents, tokenizer, tmp_path, end_id
):
    output_dir = f"{tmp_path}/with space"
    shards = write_token_files(odd_documents, output_dir, end_id).collect()
    sorted_rows = sorted(
        (row[:2] for row in EDGE_CASE_DOCUMENTS),
        key=lambda row: (row[0] is not None, row[0], row[1] or ""),
    )
    assert_same_rows(
        read_token_files(spark, output_dir).collect(),
        expected_documents(sorted_rows, tokenizer, end_id),
    )
    total_bytes = sum(path.stat().st_size for path in tmp_path.glob("*/*.tokens"))
    assert total_bytes == pytest.approx(
        sum(shard.tokens for shard in shards) * (2 if end_id == 2 else 4), rel=0.01
    )


def test_looks_up_document_by_id_in_large_shard(spark, tokenizer, tmp_path):
    rows = [(3 * n, f"number {n}") for n in range(5000)]
    (shard_metadata,) = write_token_files(
        create_documents_df(spark, rows), str(tmp_path), 2
    ).collect()
    # Simulate a truncated file left behind by a lost executor.
    (tmp_path / "part-00000-0.tokens").write_text("cut off")
    assert_same_rows(
        read_token_files(spark, str(tmp_path)).collect(),
        expected_documents(rows, tokenizer, 2),
    )
    shard = TokenShard(pa.OSFile(f"{tmp_path}/{shard_metadata.file}"))
    assert tokenizer.decode(shard.find(3 * 4321)[:-1]) == "number 4321"
    assert [shard.find(missing_id) for missing_id in (-1, 4, 15_000)] == [None] * 3
    with pytest.raises(ValueError, match="Not a complete"):
        TokenShard(pa.OSFile(f"{tmp_path}/part-00000-0.tokens"))


def test_empty_input_writes_no_shards_and_overwrite_is_rejected(
    spark, no_documents, tmp_path
):
    assert write_token_files(no_documents, str(tmp_path), 2).collect() == []
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(no_documents, str(tmp_path), 2)
