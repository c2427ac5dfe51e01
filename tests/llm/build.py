"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratingyard.llm.columns import WORD_PATTERN
from tests.build import create_df, get_physical_plan

SYLLABLES = {
    "aa": "ka lo mi ne tu ra so vi ke mu".split(),
    "bb": "sch ung ein ber ach keit zu ö pf en".split(),
    "cc": "ци ра по ны ко ве ли то жу ма".split(),
}


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    """Generate sentences of synthetic words in which a few short words occur frequently."""
    words = []
    for index in range(n_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 1, 3, 4, 5])))
        words.append(
            word.capitalize() if index % 12 == 0 else word + "." * (index % 12 == 11)
        )
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(WORD_PATTERN, text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def create_docs_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_df(spark, "doc_id bigint, text string", list(enumerate(texts)))


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus one whose name requires quoting."""
    return df.withColumns({name: lit("extra") for name in (*names, "odd.name")})


def uses_python_udf(df: DataFrame) -> bool:
    """Return whether the physical plan sends rows to Python workers."""
    return bool(re.search("Python|Pandas|InArrow", get_physical_plan(df)))
