"""Main text of pages and formatted conversations, on pages and chat turns made up for the test."""

import random
from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st

from ledgerloom.llm.chat import conversation_digests, escape, format_conversations, marked_turns, read_turns, text_spans, unescape
from ledgerloom.llm.wrappers import main_text, outline, slots

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style><script>var t="</article>";</script></head><body>
<header><p>Site</p></header><nav><ul><li><a href="/a">A</a></li><li>B</li></ul></nav><!-- <p>no</p> --><div class="ad">Buy</div>{notice}
<article><h1>Title &amp; more</h1>{body}<div class="comments"><p>First!</p></div></article>
<aside class="sidebar">Links</aside><form><label>Mail</label><input value=">"></form><footer>&copy; x</footer></body></html>"""


def test_main_text_of_pages_of_one_host(spark):
    rng, rows, expected = random.Random(2), [], {}
    for i in range(60):
        blocks = [f"Some   <b>bold</b>\n text {rng.random()}" for _ in range(rng.randint(1, 5))]
        tags = [rng.choice(["<p>{}</p>", "<p>{}", "<div><p>{}</p></div>", "<ul><li>{}</li><li>x &lt; y</li></ul>"]) for _ in blocks]
        notice = rng.choice(["", '<div id="cookie-notice"><p>We use cookies</p></div>'])
        rows.append((i, f"https://a.example/{i}", PAGE.format(notice=notice, body="".join(t.format(b) for t, b in zip(tags, blocks))), "x"))
        own = ["Title & more"]
        for tag, block in zip(tags, blocks):
            own += [" ".join(block.replace("<b>", "").replace("</b>", "").split())] + ["x < y"] * ("li" in tag)
        expected[i] = "\n".join(own)
    rows += [(100, None, None, "x"), (101, "https://b.example", "", "x"), (102, "https://b.example", "plain <p>text", "x"), (None, "https://c.example", "<p>a<p>b", "x")]
    expected |= {100: "", 101: "", 102: "plain\ntext", None: "a\nb"}
    got = main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert {r.page_id: r.text for r in got} == expected and len(got) == len(rows)
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_long_and_broken_pages_end():
    assert outline("<p>" * 20000 + "x")[1] == [[(0, "x")]]
    assert outline("<div class='" + "a" * 50000)[0] in ([], ["#"])
    assert outline("1 < 2 <!-- open")[1] == [[(0, "1 < 2")]]


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", ""]), st.text("</s>[]INST\\ab\n", max_size=30)), max_size=5))
def test_any_text_survives_formatting(turns):
    assert read_turns(marked_turns(turns)) == turns
    formatted, spans = text_spans(turns, marked_turns)
    assert [unescape(formatted[a:b]) for a, b in spans] == [t for _, t in turns]
    assert all(c not in escape(t) for _, t in turns for c in ("</s>", "[INST]", "[/INST]", "<s>"))


def test_conversations_are_read_back_and_rewriting_templates_found(spark):
    rows = [(1, 1, "assistant", "é </s>", 0), (1, 0, "user", "hi", 0), (2, 0, None, None, 0), (None, 0, "assistant", "[INST]", 0), (None, 0, "assistant", "[INST]", 0)]
    conversations = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted int")
    digest = lambda s: sha256(s.encode()).hexdigest()
    got = {r.conv_id: tuple(r)[1:5] for r in conversation_digests(format_conversations(conversations)).collect()}
    assert got == {
        1: (2, digest("user\nhi\nassistant\né </s>\n"), 6, digest("é </s>")),
        2: (1, digest("\n\n"), 0, digest("")),
        None: (2, digest("assistant\n[INST]\n" * 2), 12, digest("[INST][INST]")),
    }
    rewriting = lambda turns: f"{len(turns)} turns: " + " ".join(t for _, t in turns)
    assert all(r.rewrites and r.loss_spans is None for r in format_conversations(conversations, rewriting).collect())


def test_layout_names_around_the_article_do_not_drop_it():
    # Pages made up for the test.
    article = '<article class="post no-comments"><div class="article-header"><h1>Title</h1></div><p>Body</p><div class="share">Send</div></article>'
    rest = '<div class="comments"><article class="comment-body"><p>Reply</p></article></div><aside><article><p>Teaser</p></article></aside>'
    for around in ('<body class="has-sidebar">{}</body>', '<div class="page-with-comments">{}</div>', '<main><div id="search-results">{}</div></main>', "{}"):
        keys, blocks = outline(around.format(article + rest))
        kept = [text for own, main in zip(blocks, slots(keys, keys), strict=True) if main for _, text in own]
        assert kept == ["Title", "Body"], around


def test_text_after_marked_headings_and_paragraphs_stays(spark):
    cases = {
        '<article><p>a</p><h2 id="search">b</h2><p>c</p></article>': "a\nb\nc",
        '<article><p>a</p><p class="advert">x</p><p>c</p></article>': "a\nc",
        '<article><p>a<p class="advert">x<p>c</article>': "a\nc",
        '<article><ul><li>a<li class="share">x<li>c</ul><p>d</p></article>': "a\nc\nd",
        '<article><ul><li class="comment">x<ul><li>y</li></ul></li><li>c</li></ul><p>d</p></article>': "c\nd",
        '<article><ul><li>a</li><li class="share">x</ul><p>d</p></article>': "a\nd",
    }
    rows = [(i, f"http://h{i}.example/", html) for i, html in enumerate(cases)]
    got = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in got] == list(cases.values())


def test_texts_shared_by_plain_pages_of_a_host_are_template(spark):
    # Pages made up for the test: no telling names, so only comparing texts shows what is boilerplate.
    page = '<body><div class="top">Home &amp; News</div><div class="c12">{}</div><div class="bottom">All rights kept</div></body>'
    rows = [(i, "https://plain.example/a", page.format(f"<p>Story {i}</p><p>More</p>" if i % 2 else f"Story {i}")) for i in range(9)]
    expected = {i: f"Story {i}\nMore" if i % 2 else f"Story {i}" for i in range(9)}
    # Copies of one page and a host with two pages say nothing about a template.
    rows += [(i, "https://copies.example/", "<div>Same</div><p>text</p>") for i in range(10, 30)]
    expected |= {i: "Same\ntext" for i in range(10, 30)}
    rows += [(40, "https://two.example/", "<p>x</p><p>a</p>"), (41, "https://two.example/", "<p>x</p><p>b</p>")]
    expected |= {40: "x\na", 41: "x\nb"}
    # Inside an article a repeated text stays.
    rows += [(i, "https://news.example/", f"<article><p>Dear reader</p><p>{i}</p></article>") for i in range(50, 55)]
    expected |= {i: f"Dear reader\n{i}" for i in range(50, 55)}
    got = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == expected and len(got) == len(rows)


def test_many_outlines_of_a_host_are_aligned_in_groups(spark):
    # More different page structures, made up for the test, than one task aligns at a time.
    rows = [(i, "https://a.example/", "<nav><p>Menu</p></nav><article>" + "".join("<ul><li>x</li></ul>" if i >> b & 1 else "<p>y</p>" for b in range(9)) + "</article>") for i in range(450)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: "\n".join("x" if i >> b & 1 else "y" for b in range(9)) for i in range(450)}
