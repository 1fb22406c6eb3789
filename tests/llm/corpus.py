"""Small corpora. All texts, words and languages here are made up for the tests."""

import random
import zlib

import pandas as pd
from pyspark.sql import functions as F

from tests.support import create_dataframe

DOCS_SCHEMA = "doc_id bigint, text string"
LABELS_SCHEMA = "doc_id bigint, label int"

SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni nu ma mi mu".split(),
    "bb": "schor brel dwen frost gle vor zed ols pher eck".split(),
    "cc": "да ни про сто ве ли ко му ра зо".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\x0b ",
    "x",
    "123 456",
    "é😀\u2028b \x00 İ",
    "a\r\nb\r\nc\r\n",
]


def generate_words(seed, num_words, language="aa"):
    rng = random.Random(f"{seed}-{language}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.choice([1, 1, 2, 3, 4])))
        for _ in range(num_words)
    ]


def generate_prose(seed, num_words=120, language="aa"):
    """Generate text with one ten-word sentence per line."""
    words = generate_words(seed, num_words, language)
    return "\n".join(
        f"{' '.join(words[i : i + 10]).capitalize()}." for i in range(0, num_words, 10)
    )


def make_documents_df(spark, texts):
    return create_dataframe(spark, list(enumerate(texts)), DOCS_SCHEMA)


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with those an operator uses internally."""
    return df.withColumns(
        dict.fromkeys((*names, "_record", "count", "label", "odd.name"), F.lit("extra"))
    )


def table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def assign_folds(doc_ids, num_folds):
    return doc_ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
