"""Small made-up documents with copies, shared passages and odd rows."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, n_words string, part int, id string"


def words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def texts(seed: int = 1) -> list[str | None]:
    r = random.Random(seed)
    vocabulary = ["a", "The", "the", "öl", "x1", "naïve", "end.", "了", "z" * 300, "no\x1csplit"] + [
        f"w{i}" for i in range(60)]
    make = lambda n: r.choice([" ", "\n", "\t "]).join(r.choice(vocabulary) for _ in range(n))
    passage, out = make(50), [None, "", " \n\t", "one", "One", "two words", "\n lead and trail \n"]
    out += [make(r.randint(1, 90)) for _ in range(25)]
    out += [f"{make(9)} {passage} {make(r.randint(0, 30))}" for _ in range(6)]
    out += [f"{make(3)} same same same same same same same same same same same same {make(2)}"] * 2
    base = make(80).split()
    for i in range(12):  # a chain of edited copies
        base = base[:]
        base[r.randrange(len(base))] = f"edit{i}"
        out.append(" ".join(base))
    return out + [out[12], out[12], make(4000)]


def rows(seed: int = 1) -> list[tuple]:
    """With columns whose names the operators use themselves."""
    return [(i, t, "kept", 7, "x") for i, t in enumerate(texts(seed))]
