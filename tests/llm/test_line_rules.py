import re
from collections import Counter

from carteira.llm import line_rules
from odd_documents import empty_documents, odd_documents, odd_rows, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    runs = list(zip(words, words[1:], words[2:]))
    times = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(3)}
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
        len(repeated), len(words) < 50 or 2 * len(repeated) > len(words),
    )


def test_measures_match_a_plain_count(spark):
    got = line_rules.rule_report(odd_documents(spark)).collect()
    assert sorted(map(str, [(r[0], *r[1:7]) for r in got])) == sorted(str((r[0], *measures(r[1]))) for r in odd_rows())


def test_lines_fail_by_kind(spark):
    good = prose(1, 300)
    bad = ["Home | News | Sport | Contact", "All rights reserved.", "BUY!! NOW!! CHEAP!!", "a## b$$ c%% d&& e**", "no end " * 40]
    rows = [(0, good, 5)] + [(i, f"{good}\n{line}", 5) for i, line in enumerate(bad, 1)] + [(9, "\n".join([good] + [bad[0] + f" {i}" for i in range(60)]), 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int")
    clean = {r.doc_id: r for r in line_rules.clean_documents(docs).collect()}
    assert set(clean) == {0, 1, 2, 3, 4, 5}
    assert {r.text for r in clean.values()} == {good}
    assert {r.n_chars for r in clean.values()} == {len(good)}


def test_long_paragraphs_are_judged_as_a_whole(spark):
    sentence = "The river rises in the hills and runs past nine towns to the sea. "
    good = [
        sentence * 5 + "Then", sentence * 5 + "Its privacy policy was changed in May. " + sentence, "word " * 150 + "end.",
        "नदी पहाड़ों से निकलती है और समुद्र तक जाती है। " * 6, "هل يصل النهر إلى البحر؟ " * 12, "河流从山上流向大海。" * 30, "แม่น้ำไหลลงสู่ทะเล " * 15,
    ]
    bad = ["red green blue " * 20, "Acme Inc. " + "red green blue " * 100, "This site uses cookies, see our privacy policy and cookie policy. " * 4, "Click here"]
    lines = spark.createDataFrame([(line,) for line in [*good, *bad, ""]], "line string")
    failed = {r.line for r in lines.where(line_rules.line_fails(lines["line"])).collect()}
    assert failed == set(bad)


def test_columns_stay_and_empty_tables_pass(spark):
    docs = odd_documents(spark)
    assert line_rules.clean_documents(docs).schema.simpleString() == docs.schema.simpleString()
    assert line_rules.clean_documents(empty_documents(spark)).count() == 0
