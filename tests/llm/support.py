"""Synthetic text and edge-case rows that every operator must handle."""

import random

import pyarrow as pa
from pyspark.sql.functions import length, lit

SYLLABLES = {
    "en": "th e an ing er on wh ly st ed".split(),
    "de": "sch ung ei ü keit ver ch ie zu ö".split(),
    "es": "ción ll os ñ ue do ja í as bo".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Two Words",
    "\ufeffmark, no\u00a0break\u2003and \x00 nul \\ back",
    "😀😀 汉字没有空格 e\u0301 İ ß ▁ \U0010fffd",
    "it's  'll \r\n\r\n  <|endoftext|> </s> <s> 12345  ",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "anchor bucket bytes code count digest doc draw first found group ids kept key left length new "
    "node offset old place range rank root row size start taken target text_ vector weight"
).split()


def generate_text(num_words, seed=0, lang="en"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(num_words)
    )


def replace_random_words(text, num_edits, seed=0):
    """Return ``text`` after ``num_edits`` random word replacements."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(1, rng.random())
    return " ".join(words)


def create_df(spark, rows, **column_types):
    """Create a three-partition DataFrame with extra columns that expose name collisions."""
    schema = pa.schema(column_types)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_cols = {
        name: lit("extra") for name in CONFLICTING_COLUMNS if name not in column_types
    }
    return spark.createDataFrame(table).repartition(3).withColumns(extra_cols)


def documents(spark, rows):
    """Create documents from rows of ``doc_id``, ``text`` and optionally ``lang`` and ``source``."""
    docs = create_df(
        spark, rows, doc_id="int64", text="string", lang="string", source="string"
    )
    return docs.withColumn("n_chars", length("text").cast("bigint"))


def with_edge_case_ids(texts):
    """Assign sequential IDs, then add a duplicate row, a reused ID with new text, and a null ID."""
    indexed_rows = list(enumerate(texts))
    return [
        *indexed_rows,
        indexed_rows[-1],
        (0, "another text under the first id"),
        (None, "no id at all"),
    ]


def evaluate_expression(spark, texts, expression):
    """Return the value of ``expression(text)`` for each text, in input order."""
    docs = documents(spark, enumerate(texts))
    return [
        value
        for _, value in sorted(docs.select("doc_id", expression(docs.text)).collect())
    ]
