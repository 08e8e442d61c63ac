"""Operators that judge or rewrite single texts, on small invented rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from minileague.llm import chat_format, decontamination, html_extraction, quality_rules, url_filters


def test_chat_turns_are_read_back_whole(spark):
    # Made up for the test: texts and roles that imitate the template's own marks.
    texts = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "<\\\\|", None, "", "a~0b~1\\n", "é😀"]
    roles = ["user", "assistant", "assistant", "system\nassistant", None, "assistant", "~1<|"]
    rows = [(1, i, r, t, "x") for i, (r, t) in enumerate(zip(roles, texts))] + [(2, None, "user", "hi", "x"), (None, 0, "assistant", "?", "x")]
    turns = chat_format.format_turns(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, start string"))
    got = [r for r in turns.collect() if r.conv_id == 1]
    assert [chat_format.read_turn(r.formatted) for r in got] == [(r or "", t or "") for r, t in zip(roles, texts)]

    whole = "".join(r.formatted for r in got)
    examples = sorted((r for r in chat_format.example_texts(turns).collect() if r.conv_id == 1), key=lambda r: r.example)
    replies = [(i, t) for i, (r, t) in enumerate(zip(roles, texts)) if r == "assistant"]
    assert len(examples) == len(replies)
    for example, (position, reply) in zip(examples, replies):
        assert example.text == whole[: got[position].start + len(got[position].formatted)]
        assert chat_format.unescape(example.text[example.loss_start : example.loss_stop]) == (reply or "")
        assert chat_format.read_turns(example.text) == [(r or "", t or "") for r, t in zip(roles, texts)][: position + 1]

    complete = {r.conv_id: r for r in chat_format.example_texts(turns, rest=True).collect() if r.whole}
    assert complete[1].text == whole and complete[1].example is None
    assert chat_format.read_turns(complete[2].text) == [("user", "hi")]
    assert complete[None].example == 0


def plain_repeats(words):
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)})


def test_quality_measures():
    rng = random.Random(1)
    for _ in range(200):
        words = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(0, 25))]
        assert quality_rules.repeated_words(words) == plain_repeats(words)
    assert quality_rules.measure("é #a\n\n\né #a\n \n |") == (5, 7, 3, 1, 0)
    assert quality_rules.measure(None) == quality_rules.measure("") == (0, 0, 0, 0, 0)


def test_hosts_are_judged_with_a_prior(spark):
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(i, "no", "bad.example") for i in range(200)] + [(200, good, "bad.example")]
    rows += [(300 + 40 * h + i, good, f"good{h}.example") for h in range(8) for i in range(40)]
    rows += [(900, "no", "tiny.example"), (901, good, None), (902, None, None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, source string, host string")
    got = {r.doc_id: r for r in quality_rules.judge_documents(docs).collect()}
    assert len(got) == len(rows)
    assert not got[200].base_failed and not got[200].kept
    assert got[300].kept and got[901].kept and got[902].base_failed
    assert got[900].host_failure_rate < 0.9 < got[200].host_failure_rate
    assert quality_rules.drop_low_quality(docs).count() == 8 * 40 + 1
    assert quality_rules.judge_documents(docs.limit(0)).count() == 0


def plain_best(item, text):
    row = [0] * (len(text) + 1)
    for i, x in enumerate(item, 1):
        above, row = row, [i]
        for j, y in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return min(row)


def test_edit_matching_equals_plain_search():
    rng = random.Random(6)
    for _ in range(300):
        item = "".join(rng.choice("ab ") for _ in range(rng.randint(1, 12)))
        text = "".join(rng.choice("ab ") for _ in range(rng.randint(0, 30)))
        best = plain_best(item, text)
        found = decontamination.best_match(item, text, 3)
        assert (found[0] if found else None) == (best if best <= 3 and text else None) or best == len(item)


def test_leaks_with_edits_are_found_in_every_block(spark):
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 9))) for _ in range(3000)]
    items = [" ".join(rng.sample(words, 20)) for _ in range(12)] + ["too short", None]
    filler = lambda: " ".join(rng.choices(words, k=60))
    near = items[3].replace(" ", "-\n").upper()
    near = near[:20] + "x" + near[20:70] + near[71:]
    far = "".join(c if i % 8 else "z" for i, c in enumerate(items[4]))
    docs = [(0, filler()), (1, f"{filler()} {items[2]} {filler()} {items[5]}"), (2, f"{near}. {filler()}"), (3, f"{filler()} {far}"), (4, None), (5, "too short"), (6, items[7])]
    docs = spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, item_id int")
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in enumerate(items)], "item_id bigint, text string, doc_id string")
    for size in (300, 10**6):
        got = decontamination.find_leaks(docs, benchmark, block_chars=size).collect()
        assert {(r.doc_id, r.item_id) for r in got} == {(1, 2), (1, 5), (2, 3), (6, 7)}
        assert {r.doc_id: r.n_edits for r in got}[2] == 2
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()} == {0, 3, 4, 5}
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def day(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def test_captures_follow_the_list_of_their_day(spark):
    entries = [("example.org", "add", day(10)), ("example.org", "add", day(20)), ("EXAMPLE.org/", "remove", day(100)), ("example.org", "add", day(300))]
    entries += [("a.test/private", "add", day(0)), ("b.test", "add", day(5)), ("b.test", "remove", day(5)), (None, "add", day(1)), ("c.test", None, day(1))]
    entries = spark.createDataFrame(entries, "pattern string, action string, dated timestamp")
    captures = [
        ("http://www.Example.org/x", day(9), False), ("http://www.Example.org/x", day(10), True), ("example.org", day(99), True),
        ("//u@example.org:80?q", day(100), False), ("https://example.org/", day(400), True), ("http://notexample.org/", day(50), False),
        ("http://a.test/Private/1?x#y", day(50), True), ("http://a.test/public", day(50), False), ("http://b.test", day(6), False),
        (None, day(50), False), ("http://example.org", None, False), ("http://c.test/", day(9), False), ("http://www.Example.org/x", day(10), True),
    ]
    table = spark.createDataFrame([(*c[:2], i, c[2], "old") for i, c in enumerate(captures)], "url string, fetched_at timestamp, id int, expected boolean, pattern string")
    got = url_filters.judge_captures(table, entries).collect()
    assert len(got) == len(captures) and [r for r in got if r.blocked != r.expected] == []
    assert {r.pattern for r in got} == {None, "example.org", "a.test/private"}
    assert url_filters.judge_captures(table, entries.limit(0)).where("blocked").count() == 0


def test_patterns_name_paths_of_any_depth(spark):
    deep = "deep.test/" + "/".join("abcdefghijkl")
    entries = spark.createDataFrame([(deep, "add", day(0))], "pattern string, action string, dated timestamp")
    captures = spark.createDataFrame([(f"http://{deep}/page", day(1)), ("http://deep.test/a/b", day(1))], "url string, fetched_at timestamp")
    got = {r.url: r.blocked for r in url_filters.judge_captures(captures, entries).collect()}
    assert got == {f"http://{deep}/page": True, "http://deep.test/a/b": False}


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p><p>no";</script></head><body>
<nav><ul><li><a href="/">Home {n}</a></ul></nav><div class="top-ad">Buy {n}</div><div class=strip>Same words on every page</div>
<article><h1>Title&nbsp;{n}</h1><p>First <b>bold</b>{n} &amp;
 more<p>Second &lt;x> <a href="#">link</a> 2 < 3<ul><li>one {n}<li>two {n}</ul></article>
<section id="comments"><p>I think {n}</p></section><form><p>Mail</p></form><footer>&copy; {n}</footer>"""


def test_pages_keep_only_their_article(spark):
    rows = [(i, f"https://one.example/{i}", PAGE.format(n=i)) for i in range(30)]
    rows += [(100, "https://two.example/", "<p>Alone"), (101, None, None), (102, "x", ""), (103, "https://two.example/", "plain <b text' <i>and</i> rest</p>")]
    pages = spark.createDataFrame([(*r, "h", "n") for r in rows], "page_id bigint, url string, html string, host string, removed string")
    got = {r.page_id: r for r in html_extraction.extract_text(pages).collect()}
    assert got[7].text == "Title 7\nFirst bold7 & more\nSecond <x> link 2 < 3\none 7\ntwo 7"
    assert (got[100].text, got[101].text, got[102].text) == ("Alone", "", "")
    assert all(r.n_chars == len(r.text) for r in got.values()) and len(got) == len(rows)


def test_wrappers_named_after_what_they_lack_keep_their_article(spark):
    wrappers = ["no-sidebar", "has-sidebar", "elementor-widget elementor-widget-text-editor", "has-header", "page with-comments", "no_ads"]
    rows = [(i, f"https://w{i}.example/", f'<div class="{w}"><p>Article {i}</p><div class="Sidebar">aside</div></div>') for i, w in enumerate(wrappers)]
    # The style tree still removes what such an element repeats on every page.
    rows += [(100 + i, "https://many.example/", f'<div class="search-widget">Find it</div><div class="text-widget">Article {i}</div>') for i in range(20)]
    got = {r.page_id: r.text for r in html_extraction.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {i: f"Article {i % 100}" for i in got} and len(got) == len(rows)


def test_copies_of_a_page_are_no_boilerplate(spark):
    page = '<div class="top">Same on all</div><p>Article {0}</p>'
    rows = [(i, "https://copies.example/", page.format("x")) for i in range(40)]
    rows += [(100 + i, "https://mixed.example/", page.format(max(0, i - 180))) for i in range(200)]
    got = {r.page_id: r.text for r in html_extraction.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert {got[i] for i in range(40)} == {"Same on all\nArticle x"}
    assert all(got[100 + i] == f"Article {max(0, i - 180)}" for i in range(200)) and len(got) == len(rows)


def test_columns_survive_filters(spark):
    docs = spark.createDataFrame([(1, "a b", "s", 3, "odd")], "doc_id bigint, text string, source string, n_chars bigint, `kept.x` string")
    assert quality_rules.drop_low_quality(docs).columns == docs.columns
    assert docs.select(F.col("`kept.x`")).count() == 1
