"""Small invented texts shared by the tests of the corpus operators."""

import random

import pytest


def make_texts(n: int, seed: int = 1) -> list[tuple[int, str | None]]:
    """Made-up documents with copies, near copies, shared passages and lines, and odd texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(150)]

    def prose(k: int) -> str:
        return "".join(rng.choice(words) + rng.choice([" "] * 12 + ["\n", "  ", ".\n", "\t "]) for _ in range(k))

    shared = [prose(60) for _ in range(4)]
    lines = [" ".join(rng.choice(words) for _ in range(14)) for _ in range(3)]
    odd = [None, "", " ", "\n", "\n\n a \n", "x " * 70, "a b " * 40, "\x0b" + shared[0] + "\x0c", "ü" * 300, "A b c"]
    texts: list[str | None] = list(odd)
    while len(texts) < n:
        kind = rng.random()
        if kind < 0.15:
            texts.append(rng.choice(texts))
        elif kind < 0.35:
            copy = (rng.choice(texts) or "").split(" ")
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
        elif kind < 0.55:
            texts.append(prose(rng.randint(0, 40)) + rng.choice(shared) + prose(rng.randint(0, 40)))
        elif kind < 0.7:
            texts.append(prose(20) + "\n " + rng.choice(lines).upper() + "\t\n" + prose(20) + "\n" + rng.choice(lines))
        else:
            texts.append(prose(rng.randint(1, 300)))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.fixture(scope="session")
def texts():
    return make_texts(220)


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    rows = [(i, t, "x", "s", i, None) for i, t in texts]
    schema = "doc_id bigint, text string, line string, fp string, n_words bigint, starts string"
    return spark.createDataFrame(rows, schema).repartition(5)
