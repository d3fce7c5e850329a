"""Small made-up corpora with odd rows, shared by the tests of this folder."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Extra columns whose names clash with what operators use inside or return.
CLASHES = {"fingerprint": "x", "component_id": "x", "score": "x", "statistics": "x", "rate": "x", "copies": "x",
           "shard": "x", "slot": "x", "n_words": "x", "start": "x", "node": "x", "_text": "x"}

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, count: int, stems: str = "bcdfghjklmnpqrstvwz") -> list[str]:
    """Invented words, the same for the same seed."""
    pick = random.Random(seed)
    return ["".join(pick.choice(stems) + pick.choice("aeiou") for _ in range(pick.randint(1, 4))) for _ in range(count)]


def odd_texts() -> list[str | None]:
    """Null, empty, blank, tiny, very long, non-ASCII and repeated texts."""
    return [None, "", " \n\t ", "a", "A b c", "!!! ### 123", " ".join(words(1, 60_000)), "Été à l’œuvre, ça va où ?",
            "same text here for all of them", "same text here for all of them", "tab\tand odd \x1c space end \n",
            "<|endoftext|> it's  two  spaces\n\n\nthree lines <|im_end|>", "\U0001f600 emoji \U0001f600\U0001f600",
            "x" * 5000]


def documents(spark: SparkSession, texts: list[str | None], lang: str | None = "en") -> DataFrame:
    rows = [(k, text, lang, "site", len(text or "")) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def with_clashes(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit(value) for name, value in CLASHES.items() if name not in docs.columns})
