"""Made-up documents for tests: ordinary ones, edited copies, and odd rows."""

import random

ODD = [None, "", " \t\n", "a", "One two", "x" * 5000, "Ünïcode, 中文字 ΑΣ. 😀", "line\nline\nline\nline", "\x00 \x85   nul", "<|endoftext|> 12²Ⅷ"]


def made_up(n: int, seed: int = 3, words: int = 60) -> list[str]:
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(2, 9))) for _ in range(800)]
    return [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(5, words))) for _ in range(n)]


def edited_copies(text: str, n: int, seed: int = 5) -> list[str]:
    """Copies of a text with one word replaced in each."""
    rng = random.Random(seed)
    out = []
    for k in range(n):
        words = text.split(" ")
        words[rng.randrange(len(words))] = f"edit{k}"
        out.append(" ".join(words))
    return out


def documents(spark, texts, sources=("a", "b", None)):
    rows = [(k, t, "en", sources[k % len(sources)], len(t or ""), "other") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, fingerprint string")
