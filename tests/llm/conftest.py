import os

import pytest

from aeriform.llm.tokens import read_tokenizer


@pytest.fixture(scope="session")
def tokenizer_json() -> str:
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="session")
def docs(spark):
    """Made-up rows: null and empty texts, repeats, a very long text, and columns whose names clash with the library's own."""
    rows = [
        (5, "A first text, with some words. And a second line\nthat ends it.", "en", "b"),
        (3, None, None, None),
        (9, "", "en", "a"),
        (12, "A first text, with some words. And a second line\nthat ends it.", "en", "a"),
        (7, " ".join(f"word{i % 700}x" for i in range(30_000)), "en", "a"),
        (1, "Grüße aus Köln, 12 Äpfel!", "de", None),
        (20, " \n ", None, "b"),
        (21, "<|endoftext|> don't I'll ΑΣ x", "en", "b"),
    ]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    for name in ("order", "shard", "id", "band"):
        frame = frame.selectExpr("*", f"'kept' AS `{name}`")
    return frame
