import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng, words=40, pick="abcdefgh"):
    return " ".join("".join(rng.choice(pick) for _ in range(rng.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="session")
def corpus(spark):
    """Made-up documents: copies, near copies, a shared passage, blanks, nulls and a long text."""
    rng = random.Random(3)
    base = [sentence(rng, rng.randint(3, 160)) for _ in range(60)]
    passage = sentence(rng, 70)
    edited = base[7].split()
    edited[5] = "changed"
    texts = [
        *base,
        base[3],
        base[3],
        base[4] + " ",
        *(sentence(rng, 20) + "\n" + passage + "\n" + sentence(rng, 30) for _ in range(6)),
        passage,
        passage + " " + passage,
        " ".join(edited),
        sentence(rng, 4000),
        None,
        None,
        "",
        " \n\t ",
        "one",
        "日本語 の テキスト です ね はい",
        "a b c d  e\x0bf",
        "word " * 300,
        "word " * 290,
    ]
    rows = [(i * 3 + 1, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 4}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(5), {r[0]: r[1] for r in rows}


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
