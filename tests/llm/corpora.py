"""Small synthetic test corpora, built with a seeded random generator."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT_SCHEMA = "doc_id bigint, text string"
SYLLABLES = "ba de ki lo mu na pe ri so tu va we xi yo zu é ñ 山".split()

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    id shard others group tile left right row cell rate copy weight count fields words kept_id
    surplus_id first_id component_id n_words n_bytes removed score ids message part vector a.b
""".split()


def generate_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1)
        )
    return words


def generate_rows_with_duplicates(seed: int) -> list[tuple[int, str | None]]:
    """Generate (id, text) rows with shuffled ids.

    Covers exact and near duplicates, shared passages of varying length, runs, periodic text and edge cases.
    """
    rng = random.Random(seed)
    original = generate_words(rng, 150)
    passage = generate_words(rng, 80)
    documents = [original] * 12 + [
        apply_random_edits(rng, original, rng.randint(1, 6)) for _ in range(25)
    ]
    documents += [
        generate_words(rng, rng.randint(0, 40))
        + passage[:size]
        + generate_words(rng, 9)
        for size in range(0, 80, 2)
    ]
    documents += [
        generate_words(rng, period) * (count // period)
        for period in (1, 2, 3, 7, 20)
        for count in (35, 36, 90)
    ]
    documents += [rng.choices("ab", k=200) for _ in range(4)] + [
        generate_words(rng, 40_000) + passage,
        ["z"] * 3000,
    ]
    texts = [rng.choice([" ", " ", "\n", " \t"]).join(words) for words in documents]
    texts += [
        None,
        "",
        " \r\n",
        "\0" * 70,
        "\0" * 60 + "x",
        " " * 40,
        "😀" * 30,
        "😁" + "😀" * 20,
        "q" * 5000,
    ]
    return list(zip(rng.sample(range(-50, 1000), len(texts)), texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def spans(structs) -> list[tuple[int, int]]:
    return [tuple(span) for span in structs]
