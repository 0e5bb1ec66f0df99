import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

# Made-up texts: ordinary ones, repeats, passages that many share, and odd cases.
PASSAGE = " ".join(f"shared{i}" for i in range(60))
ODD_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "Two  words",
    "Ein Text mit Umlauten: äöü ß é 漢字 🙂 \x00 end",
    "a b c a b c a b c a b c",
    "line\nline\n\nother\nline",
    "x" * 5000,
    "  lead and trail \n\n \u00a0 odd\x85space   runs  ",
    "don't we'll I'M 3rd 1234567 <|endoftext|> #*$%&|<>",
    PASSAGE,
    "before " + PASSAGE + " after",
    PASSAGE + " " + PASSAGE,
    " ".join(f"w{i % 97} v{i % 89}" for i in range(4000)),
]


@pytest.fixture(scope="session")
def texts():
    """Texts by id; ids have gaps and several texts repeat."""
    return {3 * i + 1: t for i, t in enumerate(ODD_TEXTS + ODD_TEXTS[5:12] + [PASSAGE.upper()])}


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a table with columns whose names clash with those of results."""
    rows = [(i, t, "en" if i % 2 else None, "s", None if t is None else len(t), 0.5, "x", i) for i, t in texts.items()]
    names = "doc_id long, text string, lang string, source string, n_chars long, score double, rest string, n_words long"
    return spark.createDataFrame(rows, names).repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)


@pytest.fixture(scope="session")
def ranks():
    from marginscope.llm.jobs import vocabulary

    return vocabulary()
