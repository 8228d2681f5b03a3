"""A small table of made-up documents with the odd cases that every text operator must handle."""

from __future__ import annotations

import os
import random

import pytest

ROWS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int, size string, label string"


def made_up_rows(seed: int = 7, count: int = 240) -> list[tuple]:
    """Invented prose in two made-up languages, with copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    parts = {"aa": ["ta", "ko", "mi", "ru", "se", "lo", "ve"], "bb": ["schn", "ärk", "oud", "wijf", "gle", "ompf", "üst"]}
    vocabulary = {k: ["".join(rng.choices(v, k=rng.randint(1, 4))) for _ in range(400)] for k, v in parts.items()}
    passage = " ".join(rng.choices(vocabulary["aa"], k=60))
    rows: list[tuple] = []
    for doc_id in range(count):
        lang = rng.choice(["aa", "aa", "bb"])
        words = rng.choices(vocabulary[lang], k=int(rng.lognormvariate(4.5, 1)) + 1)
        text = "".join(w + rng.choice([" ", " ", " ", " ", "\n", ".\n", "  "]) for w in words)
        kind = rng.random()
        if kind < 0.15 and rows:
            _, text, lang, *_ = rng.choice(rows)
        elif kind < 0.25 and rows:
            _, text, lang, *_ = rng.choice(rows)
            text += " " + rng.choice(vocabulary[lang])
        elif kind < 0.35:
            text, lang = f"{text[:50] if lang == 'aa' else ''} {passage} {text[50:] if lang == 'aa' else ''}", "aa"
        rows.append((doc_id * 3 + 1, text, lang, rng.choice(["s1", "s1", "s1", "s2", "S3"]), len(text), 1, "x", "y"))
    odd = [None, "", "   \n\t ", "word", "12 34 !!", "A b c É é ΑΣ <|endoftext|> don't 🙂 it's", "x " * 3000, "a b c d e f g h " * 40,
           "\n".join(["same line here"] * 5), "Ends with  spaces   ", "Ends with spaces"]
    rows += [(10_000 + k, t, None if k % 3 else "aa", None if k % 2 else "s2", None, None, None, None) for k, t in enumerate(odd)]
    return rows


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return made_up_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows with a repeated row and a row without an id besides, over several partitions."""
    return spark.createDataFrame([*rows, rows[0], (None, "a text without an id", "aa", "s1", 1, 1, "x", "y")], ROWS_SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def plain(spark, rows):
    """Only rows with distinct ids."""
    return spark.createDataFrame(rows, ROWS_SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], ROWS_SCHEMA)


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
