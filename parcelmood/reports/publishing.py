"""Writing a report as a folder of result tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmood.operators.frames import union_by_name
from parcelmood.parallel import map_jobs
from parcelmood.scratch import materialize, create_scratch_dir
from parcelmood.sources.tables import replace_table

Query = Callable[[SparkSession, str], DataFrame]
Section = Callable[..., DataFrame]


def publish_report(
    spark: SparkSession,
    tables_dir: str,
    sections: Mapping[Section, Query | None],
    report_dir: str | None,
) -> DataFrame:
    """Replace one table per section, named after its function, and list the sections with their row counts.

    `sections` maps each one to the costly intermediate table that it shares with others, if any. That
    table is computed once and handed to the section as its third argument.
    """
    folder = report_dir or create_scratch_dir(spark, "report")

    def publish(section: Section, *shared: DataFrame) -> DataFrame:
        stored = replace_table(
            section(spark, tables_dir, *shared), folder, section.__name__
        )
        return stored.agg(
            F.lit(section.__name__).alias("section"), F.count("*").alias("row_count")
        )

    def publish_all_using(intermediate: Query | None) -> DataFrame:
        shared = [materialize(intermediate(spark, tables_dir))] if intermediate else []
        users = [section for section, used in sections.items() if used is intermediate]
        return union_by_name(
            map_jobs(spark, lambda section: publish(section, *shared), users)
        )

    return union_by_name(
        map_jobs(spark, publish_all_using, dict.fromkeys(sections.values()))
    )
