"""Made-up texts, and what several tests ask of a plan."""

from __future__ import annotations

import random
import re

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "\x00 nul\xa0bytes\u2003 😀 É e\u0301 \ufeff",
]


def generate_text(seed: int, words: int, vocabulary: int = 100_000) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))


def apply_random_edits(text: str, seed: int, edits: int) -> str:
    draw, words = random.Random(seed), text.split(" ")
    for place in draw.sample(range(len(words)), edits):
        words[place] = f"edit{seed}x{place}"
    return " ".join(words)


def assign_ids(texts, first: int = 0) -> list[tuple[int, str | None]]:
    return list(enumerate(texts, first))


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def get_physical_plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(frame) -> bool:
    return bool(re.search("Python|Pandas|InArrow", get_physical_plan(frame)))
