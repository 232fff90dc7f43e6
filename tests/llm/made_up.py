"""Synthetic test texts and documents, including deliberately corrupted ones."""

import random
import re

from pyspark.sql.functions import lit

from spendlab.llm.tables import DOCUMENTS
from spendlab.sources.tables import inline_table

_SYLLABLES = "ba de ki lo mu na pe ri so tu vé wa xi yo zu".split()

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "ONE",
        "two words",
        "two\u00a0words",
        "a\x00b \x00",
    ),
    *(
        "ÉCOLE école İstanbul ß",
        "漢字 かな 😀😀 😀",
        "it's  we'll \n\n x's \u3000 y ",
        "<|endoftext|>",
    ),
]

# Names that collide with the operators' intermediate and output columns.
CLASHING_NAMES = [
    *(
        "input",
        "size",
        "draw",
        "repeats",
        "weight",
        "target",
        "node",
        "digest",
        "group",
        "part",
    ),
    *(
        "score",
        "label",
        "n_words",
        "length",
        "origin",
        "key",
        "range",
        "Fingerprint",
        "a.b",
    ),
]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def chunk_ids(ids, capacity):
    """Split token IDs into ordered (offset, chunk) pairs. Only the first chunk may be partial."""
    ends = range(len(ids), 0, -capacity)[::-1]
    return [(max(end - capacity, 0), ids[max(end - capacity, 0) : end]) for end in ends]


def prose(seed, n_words=120):
    """Generate sentences of random words, three sentences per line."""
    rng, words = random.Random(seed), []
    for i in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        separator = ".\n" if i % 36 == 35 else ". " if i % 12 == 11 else " "
        words.append((word.capitalize() if i % 12 == 0 else word) + separator)
    return "".join(words).strip()


def junk(seed, n_words=120):
    """Generate low-quality text with all caps, symbols, repeated words or pipe separators."""
    words = words_of(prose(seed, n_words))
    return [
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(f"{word}$$$" for word in words),
        " ".join(word for word in words[::8] for _ in range(8)),
        " | ".join(words),
    ][seed % 4]


def replace_words(text, n_replacements, seed):
    """Replace ``n_replacements`` randomly chosen words in the text."""
    rng, words = random.Random(seed), words_of(text)
    for i in rng.sample(range(len(words)), n_replacements):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_document(doc_id, text, lang="en", source="web"):
    return (doc_id, text, lang, source, None if text is None else len(text))


def documents(spark, rows):
    """Build a three-partition DataFrame with clashing columns from ``make_document`` arguments."""
    df = inline_table(
        spark, [make_document(*row) for row in rows], DOCUMENTS.schema.toDDL()
    )
    return with_clashing_columns(df.repartition(3))


def with_clashing_columns(df):
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))
