"""Helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing ly wh".split(),
    "de": "sch ein ung keit ver ge ach pf tz ü ö ß lich".split(),
    "fi": "kka lla ssa uu ää ko mi tu yö nen va pä".split(),
}


def prose(seed: int, words: int = 60, lang: str = "en") -> str:
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    ]
    return (
        " ".join(
            token + "." * (i % 9 == 8) for i, token in enumerate(tokens)
        ).capitalize()
        + "."
    )


def make_documents(texts: Iterable[str | None]) -> DataFrame:
    return make_df("doc_id long, text string", enumerate(texts))


def make_embeddings(rows: Iterable[tuple]) -> DataFrame:
    return make_df("vec_id long, embedding array<float>, label int", rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses, plus one whose name needs quoting."""
    return df.select(
        "*", *[F.lit("extra").alias(name) for name in (*names, "odd.`name")]
    )
