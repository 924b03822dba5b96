"""Small collections with odd rows, made up for the tests."""

from __future__ import annotations

import random

import pytest

WORDS = ("river stone of the light and market over winter in glass a harbour with silent letter for eleven "
         "garden door on summer engine paper between morning field").split()


def prose(seed: int, count: int) -> str:
    """Made-up prose whose words repeat with the usual skew."""
    pick = random.Random(seed)
    words = [pick.choice(WORDS[:8] if pick.random() < 0.4 else WORDS) + pick.choice(["", "", "er", "ing", "s"])
             for _ in range(count)]
    return " ".join(words)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Texts with nulls, blanks, copies, near copies, repeated ids, a very long text, and a clashing column."""
    base = prose(1, 200)
    words = base.split()
    near = " ".join(words[:100] + ["changed"] + words[101:])
    rows = [(1, base), (2, base), (3, near), (4, prose(2, 200)), (5, None), (6, ""), (7, " \n\t "), (8, "one two"),
            (9, "one two"), (10, prose(3, 30_000)), (11, "\n".join([prose(4, 30)] * 3)), (11, prose(5, 60)),
            (None, prose(6, 80)), (12, "| ".join(prose(7, 300).split())), (13, "naïve Ünïcode text …  with blanks")]
    rows += [(20 + i, prose(100 + i, 120 + i)) for i in range(30)]
    return spark.createDataFrame([(i, t, "en" if n % 7 else None, f"s{n % 3}", 0, 1) for n, (i, t) in enumerate(rows)],
                                 "doc_id long, text string, lang string, source string, n_chars long, count long")
