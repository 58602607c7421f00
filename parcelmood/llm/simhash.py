"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) of word shingles."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelmood.llm.arrays import map_texts
from parcelmood.llm.components import connected_components
from parcelmood.llm.corpus import select_id_and_text, select_documents, text_hash
from parcelmood.llm.hamming_join import find_hamming_edges
from parcelmood.operators.joins import lookup_join
from parcelmood.scratch import materialize
from parcelmood.sizing import repartition_for_parallelism

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_HASH_BATCH_SIZE = 2**15


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash as a long, setting each bit that is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased and words are joined by a space. Every occurrence of a shingle counts, and a
    text with fewer than `shingle_words` words forms one shingle. Null texts and texts without words hash to 0.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _simhash(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return map_texts(hash_batch, text, "long")


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Returns `doc_id`, `fingerprint` and `component_id` (the component's smallest non-null id) for every input row,
    including duplicates. Texts without words have fingerprint 0 and are matched like any other. Empty input
    gives empty output. Fingerprints are deduplicated before the similarity search.
    """
    members = _assign_components(documents, shingle_words, max_distance)
    components = members.groupBy("root").agg(
        F.min("doc_id").alias("smallest"), F.count("*").alias("members")
    )
    return lookup_join(members, components.filter("members > 1"), "root").select(
        "doc_id", "fingerprint", F.coalesce("smallest", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component: the one with the smallest id, with all columns.

    A null-id row is kept only if its component has no non-null id. Dissimilar texts are kept even if they share an id.
    """
    members = _assign_components(
        documents, shingle_words, max_distance, text_hash().alias("text_hash")
    )
    representatives = members.groupBy("root").agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash")).alias("first")
    )
    keys_to_keep = representatives.select(
        "first.doc_id", "first.text_hash", F.lit(1).alias("copies")
    )
    return select_documents(
        documents,
        keys_to_keep,
        {"doc_id": F.col("doc_id").cast("long"), "text_hash": text_hash()},
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int, *extra_cols: Column
) -> DataFrame:
    """Return each row's `doc_id`, `extra_cols`, `fingerprint` and `root` (its component's smallest fingerprint)."""
    texts = repartition_for_parallelism(select_id_and_text(documents))
    fingerprints = materialize(
        texts.select(
            "doc_id", *extra_cols, simhash("text", shingle_words).alias("fingerprint")
        )
    )
    roots = connected_components(
        find_hamming_edges(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return materialize(
        lookup_join(fingerprints, roots, "fingerprint").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )
