"""Join corpus lines to the file catalog. Lines may be heavily skewed toward a single file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shardwise.operators.joins import lookup_join
from shardwise.sources.tables import load_corpus, load_table


def join_catalog(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Full outer join lines to the catalog, adding each file's folder and name.

    ``found_in`` is ``both``, ``lines`` or ``catalog``. Spark cannot broadcast a full outer join or
    split its skewed keys, so this unions a left join with the unmatched catalog rows.
    """
    catalog = files.select("file_id", "folder", "file_name")
    joined = lookup_join(
        lines, catalog.withColumn("found_in", lit("both")), "file_id", "left"
    )
    unmatched_files = catalog.join(
        lines.select("file_id").distinct(), "file_id", "left_anti"
    )
    return joined.fillna({"found_in": "lines"}).unionByName(
        unmatched_files.withColumn("found_in", lit("catalog")), allowMissingColumns=True
    )


def load_lines_with_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus with a ``folder`` column, which is null for files not in the catalog."""
    folders = load_table(spark, data_dir, "corpus_files").select("file_id", "folder")
    return lookup_join(load_corpus(spark, data_dir), folders, "file_id", "left")


def join_lines_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the corpus to its catalog, keeping unmatched rows from both sides."""
    return join_catalog(
        load_table(spark, data_dir, "corpus_lines"),
        load_table(spark, data_dir, "corpus_files"),
    )
