"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  padded\twords \n",
    "a b c a b c a b c\nline\nline\n \n \nline \n",
    "no break  spaces\u3000 \x85 \x1c too \n",
    "NUL \x00 and \U0001f3b2 and 漢字かな and é J\u030c İ ΟΔΟΣ. ẞ",
    "It's they'll I'D 'tis, don't!! #1 $5.50 *&%|<> 2024",
    "a<|endoftext|>b <|endoftext|> <|ENDOFTEXT|>.<|startoftext|>",
    "x" * 70_000,
]

# Column names that operators use internally and that could collide with input columns.
CLASHING_COLUMNS = """
doc row_key score size copies target weight repeat rows row key node root digest words signature
sketch quality features mentions counts measured start file block tokens item_id before _slice
"""

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, length, vocabulary=3000):
    """Generate ``length`` random words with a Zipf-like distribution, as in natural text."""
    rng = random.Random(seed)
    ranks = rng.choices(
        range(vocabulary), [1 / (n + 5) for n in range(vocabulary)], k=length
    )
    return " ".join(
        "".join(_SYLLABLES[rank // 20**n % 20] for n in range(3)) for rank in ranks
    )


def make_edge_case_rows():
    """Build rows with edge-case and very long texts, null and duplicate IDs, and duplicate rows."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 90_000),
        *(generate_text(n, 20 * n) for n in range(1, 9)),
    ]
    rows = [(n, text, [None, "a", "b"][n % 3]) for n, text in enumerate(texts)]
    return [
        *rows,
        (None, generate_text("no id", 60), "a"),
        (3, "the same id again", "b"),
        rows[-1],
        rows[-1],
    ]


def table(rows, schema=DOCUMENTS_SCHEMA):
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def documents(spark, rows):
    """Create a (doc_id, text, source) DataFrame with extra columns to expose name collisions."""
    clashing_columns = {name: F.lit("mine") for name in CLASHING_COLUMNS.split()}
    return spark.createDataFrame(table(rows)).withColumns(clashing_columns)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def read_parquet_rows(folder, name="documents"):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def fail_first_task_attempt(df):
    """Pass rows through unchanged, but fail each task's first attempt after its last batch."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost by the test")

    return df.mapInArrow(inject_failure, df.schema)
