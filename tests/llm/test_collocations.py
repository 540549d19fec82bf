import random
import re
from collections import Counter, defaultdict

from carteira.llm import collocations
from odd_documents import SCHEMA, empty_documents, odd_documents, odd_rows


def brute_force(rows, least, covered, top):
    counts = defaultdict(Counter)
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found, around = [], Counter()
        for longer in (q for q in f if len(q) == 3 and f[q] >= least):
            for part in (longer[:2], longer[1:]):
                around[part] = max(around[part], f[longer])
        for phrase, a in f.items():
            if len(phrase) == 1 or a < least or around[phrase] and 100 * around[phrase] >= covered * a:
                continue
            score, k, l, r = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), l, r))
        n = sum(c for p, c in f.items() if len(p) == 1)
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def mined(docs, **options):
    return sorted(tuple(r) for r in collocations.mine_phrases(docs, **options).collect())


def sentences(seed, count):
    """Text made up for the test: few words with fixed phrases among them, and odd marks."""
    rng = random.Random(seed)
    few = ["New York", "New York City", "of the", "the", "Ärzte ohne Grenzen", "x", " ", "a\tb", "é", "Z\x1cz", "in spite of", "in"]
    return [rng.choice(["", " ", ". "]).join(["", *(rng.choice(few) + rng.choice([" ", "  ", ", ", "\r\n", "?!"]) for _ in range(rng.randint(0, 60)))]) for _ in range(count)]


def test_phrases_match_a_plain_count(spark):
    rows = [(i, t, [None, "und", "en", "de"][i % 4], None, None, None, None, None) for i, t in enumerate(sentences(1, 300))]
    rows += odd_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    expected = [(r[1], r[2]) for r in rows]
    assert mined(docs, least=4, covered=50, top=40) == brute_force(expected, 4, 50, 40)
    assert mined(docs, least=2, covered=101, top=2000) == brute_force(expected, 2, 101, 2000)


def test_stripes_of_frequent_words_are_cut_without_change(spark, monkeypatch):
    docs = spark.createDataFrame([(t, "en") for t in sentences(2, 200)], "text string, lang string").repartition(4)
    whole = mined(docs, least=3)
    monkeypatch.setattr(collocations, "WIDE_SHARE", 0.02)
    assert mined(docs, least=3) == whole != []


def test_scores_are_exact_beyond_64_bits(spark):
    n = 3_000_000_000_001
    phrases = spark.createDataFrame([("en", "a b", n)], "lang string, phrase string, n long")
    counts = spark.createDataFrame([("en", "a", n + 1), ("en", "b", n)], "lang string, phrase string, n long")
    assert collocations.score_cuts(phrases, counts).first().score == 10**6 * n * n // ((n + 1) * n)


def test_empty_tables_and_odd_rows_pass(spark):
    assert mined(empty_documents(spark)) == []
    assert collocations.mine_phrases(odd_documents(spark)).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
