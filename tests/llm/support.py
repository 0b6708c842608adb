"""Helpers for building small test corpora. All text in these tests is synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shoptrail.workspace import create_local_df

# Names that the operators use for output and intermediate columns.
CLASHING_NAMES = (
    "row size score kept digest label node root count position rank origin shard takes text_hash shingle window "
    "tokens spans candidates pieces keep_id group_size host path rule verdict messages part_no"
).split()


def documents(spark, texts):
    """Create a documents DataFrame from ``{id: text}`` or ``(id, text)`` pairs."""
    return create_local_df(
        spark,
        texts.items() if isinstance(texts, dict) else texts,
        "doc_id long, text string",
    )


def with_clashing_columns(df):
    return df.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def random_words(seed, num_words):
    """Return a list of random words, nearly all distinct."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def uses_python_workers(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("EvalPython|InPandas|InArrow|ExistingRDD", plan))
