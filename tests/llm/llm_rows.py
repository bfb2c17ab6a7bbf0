"""Small invented documents for the corpus operators, odd rows included."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, token string, words string, part int"


def odd_documents(spark, texts):
    """A documents table of ``texts`` with null columns and extra columns of clashing names."""
    return spark.createDataFrame([(i, t, None, "x", None, 7) for i, t in enumerate(texts)], SCHEMA)


def edited_texts(seed: int, count: int, words: int = 60, line: int = 0) -> list[str | None]:
    """Texts over a tiny vocabulary: many copies with a few words changed, and odd ones."""
    pick = random.Random(seed)
    names = [f"w{n}" for n in range(30)]
    bases = [[pick.choice(names) for _ in range(pick.randint(1, words))] for _ in range(count // 12 + 2)]
    texts: list[str | None] = [None, "", " \n\t", "a", "a", "long " * 30_000]
    while len(texts) < count:
        text = list(pick.choice(bases))
        for _ in range(pick.choice([0, 0, 1, 2])):
            text[pick.randrange(len(text))] = pick.choice(names)
        if line:
            text = [w + ("\n" if n % line == line - 1 else "") for n, w in enumerate(text)]
        texts.append(" ".join(text))
    return texts


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
