import os
import random

import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "row string, key string, hash string, size string, words string, found string, _of string, id string")


def words(rng, letters, count):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(count))


@pytest.fixture(scope="session")
def texts():
    """Texts made up for the tests: prose in two invented languages, copies, and odd ones."""
    rng = random.Random(3)
    prose = [words(rng, "abcdefgh" if i % 2 else "opqrstuv", 60) + ".\n" + words(rng, "klmn", 9) + "." for i in range(60)]
    prose += [prose[0], prose[0], prose[1] + " tail", prose[2].upper()]
    return [*prose, None, "", " \n\t ", "one", "one two", "éÉ ſ K ok <|endoftext|> 🙂 x  y \n z w", "a\x00b c\x1fd", "ab " * 3000,
            "long " + words(rng, "abcdefgh", 20_000)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents with repeated rows, null keys and columns that clash with inner names."""
    rows = [(i, t, None if i % 7 == 0 else "ab"[i % 2], [None, "s0", "s1", "s1"][i % 4], len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, "no key at all", None, None, None), (None, None, None, None, None)]
    return spark.createDataFrame([(*r, *["x"] * 8) for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
