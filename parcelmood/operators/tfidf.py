"""TF-IDF weighting over a size-limited vocabulary.

Each row is a document, so duplicate documents need no ID. Fitting shuffles one partially aggregated
count per term and task; computing weights requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelmood.functions.literals import double_array, quoted, sql_text
from parcelmood.functions.text import WORD_PATTERN, is_in_word_list, words
from parcelmood.operators.ranking import top_k_rows

MIN_DOCUMENTS = 5
MAX_TERMS = 512


def term_frequencies(
    documents: DataFrame, text_col: str, stop_words: Collection[str]
) -> DataFrame:
    """Return each `term` with its document frequency (`doc_count`) and total occurrences (`total_count`)."""
    # Concatenate each document's distinct words with all its words to compute both counts in one pass.
    tokens = (
        documents.select(words(F.col(text_col)).alias("words"))
        .select("words", F.array_distinct("words").alias("distinct_words"))
        .select(
            F.size("distinct_words").alias("distinct_count"),
            F.concat("distinct_words", "words").alias("listing"),
        )
        .select(
            "distinct_count", F.posexplode_outer("listing").alias("position", "term")
        )
    )
    in_distinct_prefix = F.col("position") < F.col("distinct_count")
    return (
        tokens.filter(
            F.col("term").isNotNull() & ~is_in_word_list(F.col("term"), stop_words)
        )
        .groupBy("term")
        .agg(
            F.count_if(in_distinct_prefix).alias("doc_count"),
            F.count_if(~in_distinct_prefix).alias("total_count"),
        )
    )


def build_vocabulary_table(
    documents: DataFrame,
    frequencies: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    max_terms: int = MAX_TERMS,
) -> DataFrame:
    """Return the `max_terms` most frequent terms in `frequencies` that occur in at least `min_documents` documents.

    Ties are broken by ascending term. `term_index` numbers the terms in code point order, and `idf` is
    the smoothed `ln((1 + num_documents) / (1 + doc_count)) + 1`, where `num_documents` includes empty documents.
    """
    eligible_terms = frequencies.filter(F.col("doc_count") >= min_documents)
    num_documents = documents.agg(F.count("*")).scalar()
    return top_k_rows(
        eligible_terms, [F.desc("total_count"), "term"], max_terms
    ).select(
        "term",
        (F.row_number().over(Window.orderBy("term")) - 1).alias("term_index"),
        "doc_count",
        "total_count",
        (F.log((1 + num_documents) / (1 + F.col("doc_count"))) + 1).alias("idf"),
    )


@dataclass(frozen=True)
class Vocabulary:
    """Fitted terms in code point order, with their inverse document frequencies."""

    terms: list[str]
    idf: list[float]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        text_col: str,
        stop_words: Collection[str],
        min_documents: int = MIN_DOCUMENTS,
        max_terms: int = MAX_TERMS,
    ) -> Vocabulary:
        """Fit a vocabulary of the most frequent terms in `documents`."""
        frequencies = term_frequencies(documents, text_col, stop_words)
        return cls.of(
            build_vocabulary_table(documents, frequencies, min_documents, max_terms)
        )

    @classmethod
    def of(cls, vocabulary_df: DataFrame) -> Vocabulary:
        """Collect the output of `build_vocabulary_table` into a `Vocabulary`."""
        rows = sorted(vocabulary_df.select("term", "idf").collect())
        return cls([row.term for row in rows], [row.idf for row in rows])

    def has_term(self, text_col: str) -> Column:
        """Return whether `text_col` contains a vocabulary term, and therefore has a non-empty weight vector."""
        in_list = ", ".join(map(sql_text, self.terms or [""]))
        return F.expr(
            f"exists(regexp_extract_all({quoted(text_col)}, {sql_text(WORD_PATTERN)}, 0), word -> word IN ({in_list}))"
        )

    def with_weights(self, documents: DataFrame, text_col: str) -> DataFrame:
        """Add each document's sparse TF-IDF vector and its L2 norm.

        `weights` is an array of (`term_index`, `term_count`, `raw_weight`) structs. `raw_norm` is 0 for a
        document with no vocabulary terms.
        """
        # CountVectorizerModel needs at least one term. "" is a safe placeholder because tokens are never empty.
        vectorizer = CountVectorizerModel.from_vocabulary(
            self.terms or [""], inputCol="_words", outputCol="_counts"
        )
        counts = vectorizer.transform(
            documents.withColumn("_words", words(F.coalesce(text_col, F.lit(""))))
        )
        count_vector = F.unwrap_udt("_counts")
        idf = double_array(self.idf)
        weights = F.zip_with(
            count_vector["indices"],
            count_vector["values"],
            lambda index, count: F.struct(
                index.alias("term_index"),
                count.cast("int").alias("term_count"),
                (count * idf[index]).alias("raw_weight"),
            ),
        )
        norm_sq = F.aggregate(
            "weights", F.lit(0.0), lambda acc, entry: acc + entry.raw_weight**2
        )
        return (
            counts.withColumn("weights", weights)
            .withColumn("raw_norm", F.sqrt(norm_sq))
            .drop("_words", "_counts")
        )

    def weight_rows(self, documents: DataFrame, text_col: str) -> DataFrame:
        """Return the TF-IDF matrix in long format, one row per document and matched term; `weight` is L2-normalized."""
        id_cols = [name for name in documents.columns if name != text_col]
        terms = F.split(F.lit(" ".join(self.terms)), " ")
        return (
            self.with_weights(documents, text_col)
            .select(*id_cols, "raw_norm", F.inline_outer("weights"))
            .dropna(subset="term_index")
            .select(
                *id_cols,
                terms[F.col("term_index")].alias("term"),
                "term_count",
                "raw_weight",
                (F.col("raw_weight") / F.col("raw_norm")).alias("weight"),
            )
        )
