"""Documents made up for the tests: prose, noise, copies and odd rows."""

import random

from pyspark.sql import types as T

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType()),
    # Names that the operations use themselves.
    T.StructField("quality", T.StringType()), T.StructField("row", T.IntegerType()), T.StructField("key", T.StringType()),
])
SYLLABLES = {"en": "the and ing tion er wh th re".split(), "de": "ung sch keit der ein ü ß ver".split()}


def prose(seed: int, words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    line = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)]
    return "\n".join(" ".join(line[i : i + 12]).capitalize() + "." for i in range(0, words, 12))


def odd_rows() -> list[tuple]:
    texts = [prose(i, 60 + 7 * i, "en" if i % 2 else "de") for i in range(24)]
    texts += [texts[3], texts[3], texts[5] + " Ende.", None, "", " \t\x0b\f\r\n ", "one", "Two words", "É\u00a0è — ﬁ 😀 x", "a " * 300, prose(99, 30_000)]
    rows = [(i, t, "en" if i % 2 else "de", ["a", "b", None, "é"][i % 4], len(t or ""), "q", i, "k") for i, t in enumerate(texts)]
    return rows + [rows[4], rows[4], (None, texts[6], None, None, None, None, None, None), (None, texts[7], None, None, None, None, None, None)]


def odd_documents(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


def empty_documents(spark):
    return spark.createDataFrame([], SCHEMA)
