"""Builders for small test corpora. All texts, insults and personal data in these tests are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = [
    "an",
    "be",
    "co",
    "da",
    "el",
    "fi",
    "gö",
    "hu",
    "ix",
    "jo",
    "ka",
    "lé",
    "mu",
    "no",
    "or",
    "pi",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "one",
    "Tab\tand\x0bvertical\x0cfeed\r\nline\r\nline\r\n",
    "no\N{NO-BREAK SPACE}break \N{FIRE} ÄÖ İ \x00 漢字。 a\N{EM SPACE} b <|endoftext|> it's",
    "same same same same same same same",
]
# Edge-case texts, followed by an exact duplicate row, a duplicate ID with different text, and a null ID.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "one"),
    (3, "another text"),
    (None, "nameless"),
]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def mutate_text(rng: random.Random, text: str, num_changes: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(spark, rows, partitions: int = 2):
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], schema
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(docs_df, *names: str):
    """Add columns that collide with an operator's internal column names, plus one whose name needs quoting."""
    return docs_df.selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in (*names, "odd.name")]
    )


def read_stored_rows(data_dir, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
