from collections import Counter
from hashlib import sha256

from orderhouse.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates


def test_each_text_keeps_one_row(table, odd_rows):
    rows = mark_exact_duplicates(table(odd_rows)).collect()
    assert len(rows) == len(odd_rows)
    texts = {sha256((r[1] or "").encode()).hexdigest(): r[1] or "" for r in odd_rows}
    sizes = Counter(r[1] or "" for r in odd_rows)
    for row in rows:
        text = texts[row.text_sha256]
        ids = [r[0] for r in odd_rows if (r[1] or "") == text and r[0] is not None]
        assert row.group_size == sizes[text]
        assert row.keep_id == max(ids, default=None)
    assert Counter(r.text_sha256 for r in rows if r.kept) == Counter(texts.keys())


def test_dropping_keeps_columns_and_the_largest_id(table, odd_rows):
    docs = table(odd_rows)
    left = drop_exact_duplicates(docs)
    assert left.schema.names == docs.schema.names
    found = sorted((r.text or "", r.doc_id or 0) for r in left.collect())
    best = {}
    for key, text, *_ in odd_rows:
        best[text or ""] = max(best.get(text or "", 0), key or 0)
    assert found == sorted(best.items())


def test_large_group_of_copies_and_empty_table(table):
    rows = [(i, "same" if i % 3 == 0 else f"text {i}", "en", "a") for i in range(3000)]
    marked = mark_exact_duplicates(table(rows))
    assert marked.filter("kept").count() == 2001
    assert marked.filter("group_size = 1000 and keep_id = 2997").count() == 1000
    assert mark_exact_duplicates(table([])).count() == 0
    assert drop_exact_duplicates(table([])).count() == 0
