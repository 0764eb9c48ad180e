"""Small corpora for the operator tests. All texts are synthetic."""

import random
import re
import string

DOCS_SCHEMA = "doc_id long, text string"

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "ÉCOLE École école İstanbul ẞ",
    "no break   spaces  　wide\x85next\x1c \x1f unit",
    "it's we'LL they've  'd 12,345.6  \n\n  end ",
    "日本語のテキスト 🙂🙂 мир mir\x00nul",
    "a  <|endoftext|> b<|endoftext|>",
    "a" * 3000,
    "ab " * 700,
]


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(_generate_word(rng.randrange(vocabulary)) for _ in range(num_words))


def ascii_lower(text: str | None) -> str:
    """Lower-case ASCII letters only. Return an empty string for null."""
    return (text or "").translate(_ASCII_LOWER_TABLE)


def split_words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _generate_word(word_id: int) -> str:
    rng = random.Random(f"word {word_id}")
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
