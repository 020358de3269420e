import os

import pytest


@pytest.fixture(scope="session")
def word_tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture()
def texts(spark):
    """A table of documents with the given texts, numbered from 0; a column has the name of a common result."""
    def table(*rows):
        return spark.createDataFrame(
            [(k, text, "en", f"s{k % 3}", None if text is None else len(text), "extra") for k, text in enumerate(rows)],
            "doc_id long, text string, lang string, source string, n_chars long, score string")
    return table


#: Made-up texts at the edges: nothing, blanks, one word, odd characters, repeats, and a very long text.
ODD = [None, "", " \n\t ", "word", "Ünïcode \x1c Wörter 'RE 's 12", "a b c\na b c\na b c", "a b c\na b c\na b c",
       "x" * 400_000, " ".join(f"w{k % 977}" for k in range(120_000))]


@pytest.fixture()
def odd_texts():
    return list(ODD)
