"""Small invented documents for the tests of the corpus operators."""

import random

DOCS = "doc_id long, text string"
WORDS = "stone river light of the and carry window to a green paper hollow signal in under bright copper is market".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "er", "ing", "s"]) for _ in range(words))


ODD_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "one"),
    (5, "Two words"),
    (6, prose(6, 40)),
    (6, prose(6, 40)),
    (7, prose(7, 60) + "\n" + prose(8, 30)),
    (8, "Größe ½ \U0001f642 — naïve text\x0b" + prose(9, 25)),
    (9, prose(10, 30_000)),
    (None, prose(11, 20)),
]


def odd_docs(spark):
    """The rows above with columns whose names operators might use themselves."""
    schema = "doc_id long, text string, fingerprint string, component_id int, at int, kept boolean, end int"
    return spark.createDataFrame([(i, t, "x", 5, 6, None, 7) for i, t in ODD_DOCS], schema)
