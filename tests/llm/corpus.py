"""Builders for small test corpora. All text, including the edge cases, is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shutterwatch.session import create_local_dataframe

STOPWORDS = {
    "en": "the of and to a in is that it for was on with as be by this are at from".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im nicht dem ein eine als".split(),
}
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "One  TWO",
    "one two",
    "É é İ ß   a b   c\u0085d \x1c 🍜 é",
    "a\x00b \x7f !!! ...",
    "same same same same same same same same",
    "line\nline\n\n\nline\r\n \n \nline",
    "it's <|endoftext|> 'll  \n 12 345",
]

# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = "row rank count positions cut verdict node root key score n_words matches length training".split()


def generate_text(seed, n_words, lang="en"):
    """Generate sentences of synthetic words mixed with about 30% stopwords from the given language."""
    rng = random.Random(seed)
    stopwords = STOPWORDS[lang]
    weights = [1 / rank for rank in range(1, len(stopwords) + 1)]
    words = [
        (
            rng.choices(stopwords, weights)[0]
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        for _ in range(n_words)
    ]
    sentences = [" ".join(words[start : start + 12]) for start in range(0, n_words, 12)]
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def replace_random_words(text, seed, n_edits):
    """Replace ``n_edits`` randomly chosen words with unique placeholders."""
    words = text.split()
    for pos in random.Random(seed).sample(range(len(words)), n_edits):
        words[pos] = f"edit{seed}x{pos}"
    return " ".join(words)


def documents(spark, texts, partitions=3):
    """Build a documents DataFrame from a dict or ``(id, text)`` pairs, spreading adjacent rows across partitions."""
    rows = list(texts.items() if isinstance(texts, dict) else texts)
    return (
        create_local_dataframe(spark, rows, "doc_id long, text string")
        .withColumn("lang", F.lit("en"))
        .repartition(partitions)
    )


def make_dirty_documents(spark, texts):
    """Build the documents plus a duplicate row, a duplicate id with empty text, a null id and colliding column names."""
    first_nonempty = next((doc_id, text) for doc_id, text in texts.items() if text)
    docs_df = documents(
        spark,
        [
            *texts.items(),
            first_nonempty,
            (first_nonempty[0], ""),
            (None, first_nonempty[1]),
        ],
    )
    return docs_df.withColumns(
        {name: F.lit(name) for name in [*CLASHING_COLUMNS, "with.dot"]}
    )


def read_texts(data_dir, table="documents", key_column="doc_id"):
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(
        zip(arrow_table[key_column].to_pylist(), arrow_table["text"].to_pylist())
    )


def write_corpus(folder, texts=(), items=(), urls=(), labels=()):
    """Write the four corpus tables, each given as a dict keyed by id, to a data folder and return its path."""
    texts = dict(texts)
    metadata_columns = {
        "lang": pa.array(["en"] * len(texts), pa.string()),
        "source": pa.nulls(len(texts), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts.values()], pa.int64()
        ),
    }
    for table, key_column, value_column, value_type, rows in [
        ("documents", "doc_id", "text", pa.string(), texts),
        ("benchmark", "item_id", "text", pa.string(), dict(items)),
        ("pages", "page_id", "url", pa.string(), dict(urls)),
        ("labels", "doc_id", "toxic", pa.int32(), dict(labels)),
    ]:
        columns = {
            key_column: pa.array(list(rows), pa.int64()),
            value_column: pa.array(list(rows.values()), value_type),
        }
        pq.write_table(
            pa.table(columns | (metadata_columns if table == "documents" else {})),
            f"{folder}/{table}.parquet",
        )
    return str(folder)
