"""Small invented documents for the tests: plain prose, copies, and odd rows."""

from __future__ import annotations

import random

COLUMNS = "doc_id long, text string, lang string, source string, n_words string"
WORDS = "the of and river stone light window garden paper silver morning table letter corner winter music".split()


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + (pick.choice(["", "", "", str(pick.randrange(99))])) for _ in range(n))


def edited(text: str, seed: int, changes: int) -> str:
    pick, words = random.Random(seed), text.split(" ")
    for _ in range(changes):
        words[pick.randrange(len(words))] = f"new{pick.randrange(10**6)}"
    return " ".join(words)


def documents() -> list[tuple]:
    """Rows with nulls, empty and very long texts, ties, repeated rows, and a column whose name clashes with a result's."""
    base = [prose(i, 30 + 17 * i) for i in range(12)]
    shared = prose(500, 45)
    texts = [
        *base,
        base[3],
        base[3],
        *(edited(base[7], s, 3) for s in range(4)),
        *(f"{prose(600 + s, 25)}\n{shared} {prose(700 + s, 9)}" for s in range(3)),
        None,
        "",
        " \n\t ",
        "word",
        "Wörter　und\xa0mehr 😀 \x1c end",
        prose(900, 30_000),
        f"{shared} {shared}",
    ]
    rows = [(i, t, ["en", "de", None][i % 3], None if i % 7 == 0 else f"s{i % 2}", "clash") for i, t in enumerate(texts)]
    return [*rows, rows[2]]
