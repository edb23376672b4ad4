import re
from collections import Counter

from startide.llm import lines


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = {g for g, n in Counter(grams).items() if n > 1}
    covered = {i + k for i, g in enumerate(grams) if g in often for k in range(5)}
    full = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)), len(covered))


# Made up for the test: repeated lines, repeated windows that overlap and touch, markup.
REPEATS = ["a b c d e\na b c d e\n\n x\n x\n \n ", "p q r s t u p q r s t u v", "x x x x x x x", "a b c d e a b c d e # $ |<|>", "k l m n o z k l m n o y l m n o z"]


def test_measures_equal_brute_force(docs, spark):
    more = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(REPEATS)], "doc_id long, text string")
    rows = docs.select("doc_id", "text").where("doc_id IS NOT NULL").union(more)
    got = {r.doc_id: r for r in rows.select("doc_id", "text", *lines.measures(lines.whole_text())).collect()}
    for r in got.values():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == by_hand(r.text), r.text


def test_documents_of_common_lines_are_rejected(spark):
    own = "own words of document number %d that nobody else has in the whole world"
    common = "this very line is found in a great many documents of the host"
    rows = [(i, "h", f"{own % i}\n{common.upper() if i % 2 else common}") for i in range(40)]
    rows += [(100, "h", f"{common}\n  {common}  "), (101, "other", common), (102, None, common), (103, "h", None)]
    rows += [(200 + i, "h", "copies of one text are one text, and so they do not make its lines common") for i in range(50)]
    found = {r.doc_id: r for r in lines.clean(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert [i for i, r in found.items() if not r.kept] == [i for i in found if i in (100, 103)]
    assert found[0].removed_chars == len(common) and found[101].removed_chars == 0


def test_nothing_to_judge(docs, no_docs):
    assert lines.clean(no_docs).count() == 0
    assert lines.clean(docs).count() == docs.count()


def test_a_common_line_is_removed_from_hosts_of_any_size(spark):
    own = "Own words of  document number %d that nobody else has in the whole world"
    rows = [(i, "h", f"{own % i}\n\n  Subscribe to  OUR letter \n{i} is the end" if i < 20 else own % i) for i in range(1000)]
    found = {r.doc_id: r for r in lines.clean(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert all(r.kept for r in found.values())
    assert [found[i].text for i in range(20)] == [f"{own % i}\n\n{i} is the end" for i in range(20)]
    assert found[3].removed_chars == len("subscribe to our letter") and found[500].text == own % 500
