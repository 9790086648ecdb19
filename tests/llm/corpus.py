"""Small test corpora. All texts are synthetic."""

import random
import tracemalloc
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at es".split(),
    "de": "sch ei ung keit ch ver ü ge tz pf ie lich".split(),
    "ru": "ко ра ни ст во пр ел ть ов ска до же".split(),
}
STOPWORDS = {
    "en": "the of and to a in".split(),
    "de": "der die und das".split(),
    "ru": "и в не на".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "a",
    "It's  we'll 'RE x'' 12 ½ y  \n\n end ",
    "nul\x00byte é́ 😀😀 ΣΑΣ ▁lower▁block",
    "a <|endoftext|> b<|startoftext|>c </s> <s>",
    "!!! ??? ### 123",
    "x" * 5000,
    "ab " * 3000,
]


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words mixed with the language's stopwords."""
    words = [
        (
            rng.choice(STOPWORDS[lang])
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]
    return " ".join(word + "." * (index % 11 == 10) for index, word in enumerate(words))


def make_edge_case_rows(seed: int = 0, n_long_words: int = 200_000) -> list[tuple]:
    """Build rows with edge-case texts, prose, a multi-chunk text, a duplicate row and a null id."""
    rng = random.Random(seed)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 80, lang) for lang in SYLLABLES),
        generate_text(rng, n_long_words),
    ]
    rows = list(enumerate(texts))
    return [*rows, rows[-2], (None, generate_text(rng, 60))]


def create_docs_df(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a (`doc_id`, `text`) DataFrame with extra columns that clash with operator columns."""
    docs = spark.createDataFrame(
        rows, f"doc_id bigint, text string{extra_schema}"
    ).coalesce(3)
    colliding_cols = [
        "id",
        "rank",
        "variant",
        "records",
        "kept",
        "spans",
        "n_tokens",
        "score",
        "row",
    ]
    return docs.select(
        "*", *[lit(name).alias(name) for name in (*colliding_cols, "meta.url")]
    )


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison."""
    return Counter(repr(tuple(row)) for row in rows)


def measure_peak_memory(func, *args) -> tuple:
    """Call `func` and return its result and its peak Python and NumPy memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
