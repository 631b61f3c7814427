import os
from types import SimpleNamespace

import pytest

#: Odd texts: null, empty, white space only, short, repeated, non-Latin, and one very long.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "word",
    "Ünïcode wörds und 漢字 mixed in",
    "same text twice here",
    "same text twice here",
    "double  space\n\nand lines\r\nwith\ttabs ",
    "a <b> & #tag | 100% $5 *star*",
    "long " * 30_000,
]


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table with an extra column, given texts or (id, text) pairs."""

    def build(texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame(
            [(i, t, "en", f"host{(i or 0) % 3}", None, "extra") for i, t in rows],
            "doc_id long, text string, lang string, source string, n_chars long, kept string",
        )

    return build


@pytest.fixture(scope="session")
def odd(documents):
    return SimpleNamespace(texts=ODD_TEXTS, docs=documents([*enumerate(ODD_TEXTS), (None, "no id at all")]))
