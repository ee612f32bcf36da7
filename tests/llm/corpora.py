"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

Document = tuple[int | None, str | None]

# Column names that the operators also use internally, included to catch name collisions.
COLLIDING_COLUMNS = (
    "given row block address sender content topic key count start end size group x z0 center factor tokens shares "
    "draw rank tie number value copy counts judged mentions edits ranks text_id _salt _range _place _origin"
).split()


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ka to mi re su na lo pe di vu"
) -> str:
    """Generate a text of random words with one to three syllables each."""
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, insert or delete words in the text."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def make_edge_case_documents() -> list[Document]:
    """Build a corpus with exact duplicates, near duplicates and shared passages.

    Includes null, empty, periodic and long texts, and null, duplicate, negative and very large IDs.
    """
    rng = random.Random(7)
    passage = generate_text(rng, 45)
    original = generate_text(rng, 150)
    long_text = generate_text(rng, 7000)
    texts = [
        None,
        None,
        "",
        "",
        " \t\n",
        "one",
        "One",
        "one",
        "a b c d",
        "A b\tc  d",
        "\0",
        "ä" * 40,
        "Ä" + "ä" * 30,
    ]
    texts += [
        "x" * 49,
        "x" * 49,
        "x" * 50,
        "x" * 3000,
        "ha " * 200,
        "ha " * 35,
        "ho hum " * 18,
        "y z \x1c \x0b y",
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 20),
        "日本語のテキスト " * 40 + "🙂",
        passage,
        " ".join(passage.split()[:34]),
    ]
    texts += [
        original,
        original,
        original.upper(),
        *(apply_random_edits(rng, original, n % 6) for n in range(24)),
    ]
    texts += [
        f"{generate_text(rng, rng.randint(0, 30))}\n{passage} {generate_text(rng, rng.randint(0, 30))}"
        for _ in range(20)
    ]
    texts += [generate_text(rng, rng.randint(1, 120)) for _ in range(20)]
    revision = generate_text(rng, 120)
    texts += [revision := apply_random_edits(rng, revision, 2) for _ in range(8)]
    rng.shuffle(texts)
    duplicate_text = generate_text(rng, 60)
    null_id_text = generate_text(rng, 60)
    id_edge_cases = [
        (500, duplicate_text),
        (500, duplicate_text),
        (500, generate_text(rng, 60)),
        (None, original),
        (None, null_id_text),
        (None, null_id_text),
    ]
    return [
        *enumerate(texts, -3),
        *id_edge_cases,
        (None, None),
        (2**62, duplicate_text),
    ]


def create_documents_df(
    spark: SparkSession, documents: Iterable[Document], **columns: Sequence[str | None]
) -> DataFrame:
    """Create a documents DataFrame with ``position``, any extra string columns and all ``COLLIDING_COLUMNS``."""
    documents = list(documents)
    table = {
        "position": pa.array(range(len(documents)), pa.int64()),
        "doc_id": pa.array([doc_id for doc_id, _ in documents], pa.int64()),
        "text": pa.array([text for _, text in documents], pa.string()),
        **{name: pa.array(values, pa.string()) for name, values in columns.items()},
        **{
            name: pa.array([name] * len(documents), pa.string())
            for name in COLLIDING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(table)).coalesce(3)


def collect_and_check_rows(df: DataFrame, expected_count: int) -> list[Row]:
    """Collect the rows, sorted by ``position``.

    Asserts that each input row appears exactly once, column names are unique and ``COLLIDING_COLUMNS`` are unchanged.
    """
    rows = sorted(df.collect(), key=lambda row: row.position)
    assert [row.position for row in rows] == list(range(expected_count))
    assert len(set(df.columns)) == len(df.columns)
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)
    return rows


def find_consecutive_spans(positions: Iterable[int]) -> list[tuple[int, int]]:
    """Return the maximal runs of consecutive positions as half-open ``(start, end)`` spans."""
    positions = set(positions)
    starts, ends = (
        sorted(pos for pos in positions if pos + step not in positions)
        for step in (-1, 1)
    )
    return [(start, end + 1) for start, end in zip(starts, ends)]
