import os

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    """Path of a public tokenizer file by its name."""
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="session")
def documents(spark):
    """Rows made up for the tests: null, empty, short, repeated and long texts, and columns the operators do not know."""
    words = "the cat sat on a mat and saw the dog run over one more hill while rain fell".split()
    prose = " ".join(words[(i * i + 3 * i) % len(words)] + ("." if i % 9 == 8 else "") for i in range(400))
    rows = [(0, prose, "en", "a"), (1, prose, "en", "a"), (2, prose.replace("hill", "lake", 1), "en", "b"), (3, None, None, "b"),
            (4, "", "en", None), (5, " \n\t ", "de", "a"), (6, "One", "en", "a"), (7, "Straße über Köln, İstanbul!\nzwei  Leerzeichen", "de", "b"),
            (8, "中文 没有 空格 😀 <|endoftext|> x", None, "a"), (9, "word " * 9000, "en", "a"), (9, "word " * 9000, "en", "a"),
            (None, "no id here", "en", "a"), (11, "!!! ??? 123", "en", "c")]
    return spark.createDataFrame([(*r, "x", 1.0, "y") for r in rows],
                                 "doc_id long, text string, lang string, source string, id string, fingerprint double, part string")
