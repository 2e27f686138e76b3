"""Boilerplate lines and main texts of made-up web pages."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from orderflow.llm.html_content import align, extract_main_text, parse
from orderflow.llm.line_dedup import drop_boilerplate_lines, host_of, html_lines


def test_dropped_lines_equal_those_counted_by_hand(spark):
    rows = [(n, "big.example", f" Menu \nline {n}\n\nline {n % 40}\r\nMenu" + ("\nrare" if n % 5 == 0 else "")) for n in range(200)]
    rows += [(300 + n, "small.example", "Menu\ntext") for n in range(4)] + [(400, None, "Menu\ntext"), (401, "big.example", None), (402, "big.example", ""), (402, "big.example", "Menu")]
    seen, pages = defaultdict(Counter), Counter(host for _, host, _ in rows)
    lines = lambda text: [line.strip(" ") for line in (text or "").splitlines() if line.strip(" ")]
    for _, host, text in rows:
        seen[host].update(set(lines(text)))
    want = []
    for page, host, text in rows:
        kept = [x for x in lines(text) if host is None or pages[host] < 5 or seen[host][x] <= 0.2 * pages[host]]
        want.append((page, host, "\n".join(kept), len(lines(text)), len(lines(text)) - len(kept)))
    frame = spark.createDataFrame([(*row, 1, 2) for row in rows], "page_id long, host string, text string, pages int, common int")
    assert sorted(map(tuple, drop_boilerplate_lines(frame).collect()), key=str) == sorted(want, key=str)
    assert drop_boilerplate_lines(frame.limit(0)).collect() == []


def test_copies_of_an_article_keep_their_lines(spark):
    """Made-up hosts: a small one with an article on two pages, and a larger one where copies are a third of the pages."""
    rows = [(n, "small.example", f"Menu\nstory {max(n, 1)}") for n in range(7)] + [(7, "small.example", "Menu\nstory 6\nmore")]
    rows += [(100 + n, "large.example", f"Menu\nstory {max(n, 10)}") for n in range(30)]
    got = drop_boilerplate_lines(spark.createDataFrame(rows, "page_id long, host string, text string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {n: text.removeprefix("Menu\n") for n, _, text in rows}


def test_lines_and_hosts(spark):
    page = "<html><head><style>p {}</style></head><body><p>One <b>bold</b> line<br>two</p><!-- no --><script>x = '<p>'</script></body>"
    row = spark.createDataFrame([(page, "HTTPS://me:pw@Www.Example.org:80/a?b")], "html string, url string").select(
        html_lines(F.col("html")).alias("t"), host_of(F.col("url")).alias("h")).first()
    assert [x.strip() for x in row["t"].splitlines() if x.strip()] == ["One bold line", "two"] and row["h"] == "www.example.org"


def page(n, article):
    return f"""<!doctype html><html><head><title>Page {n}</title><script>var a = "<p>no</p>";</script></head><body>
<header><h1>The Daily Example</h1></header><nav><ul><li>Home<li>News {n}</ul></nav>
<div class="content"><p>Every page says this.</p>{article}</div>
<div id="comments"><p>Reader {n}: nice!</p></div><aside>Related {n}</aside><footer>&copy; {n}</footer></body></html>"""


def test_article_without_template_and_page_furniture(spark):
    rows = [(n, f"https://news.example/{n}", page(n, f"<h2>Story&nbsp;{n}</h2><p>It  happened\non <b>day</b> {n} &amp; ended.<p>Then {n} more.")) for n in range(30)]
    rows += [(100, None, "<p>no <i>host</i></p>"), (101, "https://news.example/x", None), (102, "https://news.example/y", ""), (103, "nonsense", "plain &lt;text&gt;"),
             (104, "https://long.example/", "<p>" + "word " * 50_000 + "</p>"), (104, "https://long.example/", "<div><p>unclosed")]
    frame = spark.createDataFrame([(*row, "clash", "clash") for row in rows], "page_id long, url string, html string, host string, blocks string")
    got = extract_main_text(frame).collect()
    assert len(got) == len(rows) and all(r["n_chars"] == len(r["text"]) for r in got)
    text = {r["page_id"]: r["text"] for r in got if r["page_id"] != 104}
    for n in range(30):
        assert text[n] == f"Story {n} It happened on day {n} & ended. Then {n} more."
    assert [text[n] for n in (100, 101, 102, 103)] == ["no host", "", "", "plain <text>"]
    assert sorted(r["n_chars"] for r in got if r["page_id"] == 104) == [8, 249_999]
    assert extract_main_text(frame.limit(0)).collect() == []


def test_notice_longer_than_the_articles_is_template(spark):
    """Made-up pages without telling names; five of them are copies of one article."""
    notice = "All rights to this made-up text are reserved. " * 20
    story = lambda n: f"Story {max(n, 4)} of the day."
    rows = [(n, f"https://legal.example/{n}", f"<body><div>Every page says this.</div><div><p>{story(n)}</p></div><div>{notice}</div></body>") for n in range(30)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {n: story(n) for n in range(30)}


def extracted(spark, rows, **settings):
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), **settings).collect()
    return {r["page_id"]: r["text"] for r in got}


def test_two_templates_of_one_host(spark):
    """Made-up pages without telling names; only comparing pages of one template shows what is template."""
    story = lambda n: f"Story {n} is told here."
    one = lambda n: f"<body><div>Front page</div><div><p>{story(n)}</p></div><div>Printed on paper.</div></body>"
    two = lambda n: f"<body><table><tr><td>Choose a topic</td><td><div><p>{story(n)}</p></div></td></tr></table><div>Call us at noon.</div></body>"
    rows = [(n, f"https://two.example/{n}", (one if n % 3 else two)(n)) for n in range(45)]
    assert extracted(spark, rows) == {n: story(n) for n in range(45)}
    assert "Front page" in extracted(spark, rows, min_articles=1000)[1]  # without induction, the template stays


def test_small_hosts_have_templates(spark):
    rows = [(n, "https://small.example/", f"<body><div>Our motto</div><div><p>Tale {n}</p></div></body>") for n in range(4)]
    assert extracted(spark, rows) == {n: f"Tale {n}" for n in range(4)}


def test_articles_inside_forms_and_widgets(spark):
    """Made-up pages: one kind wraps everything in a form, one puts articles into widgets, one has a search form beside the article."""
    story = lambda n: f"Story {n} is longer than any search box."
    kinds = [lambda n: f"<body><form><div>Menu bar</div><div><p>{story(n)}</p></div></form></body>",
             lambda n: f"<body><section class='elementor-widget-container'><p>{story(n)}</p></section></body>",
             lambda n: f"<body><form>Find {n}</form><p>{story(n)}</p></body>"]
    rows = [(n, f"https://kind{n % 3}.example/{n}", kinds[n % 3](n)) for n in range(36)]
    assert extracted(spark, rows) == {n: story(n) for n in range(36)}


def test_deep_and_long_pages(spark):
    deep = lambda n: "<div>" * 5000 + f"deep {n}" + "</div>" * 5000
    table = lambda n: "<table>" + "".join(f"<tr><td>{n} {k}</td>{'<td><p>more</p></td>' * (k * n % 3)}</tr>" for k in range(10_000)) + "</table>"
    rows = [(n, "https://deep.example/", deep(n)) for n in range(4)] + [(10 + n, "https://long.example/", table(n)) for n in range(4)]
    got = extracted(spark, rows)
    assert [got[n] for n in range(4)] == [f"deep {n}" for n in range(4)]
    assert all(got[10 + n].startswith(f"{n} 0") and f"{n} 9999" in got[10 + n] for n in range(4))


def test_alignment_is_as_large_as_the_best_of_all():
    """Random trees against the textbook recursion."""
    def best(x, y):
        if x.tag != y.tag:
            return 0
        table = [[0] * (len(y.children) + 1) for _ in range(len(x.children) + 1)]
        for i, a in enumerate(x.children, 1):
            for j, b in enumerate(y.children, 1):
                table[i][j] = max(table[i - 1][j], table[i][j - 1], table[i - 1][j - 1] + best(a, b))
        return 1 + table[-1][-1]

    rng = random.Random(4)
    tree = lambda depth: "".join(f"<{tag}>{tree(depth - 1) if depth else 'x'}</{tag}>" for tag in rng.choices(["div", "section", "ul"], k=rng.randrange(5)))
    for _ in range(200):
        one, other = parse(tree(2)), parse(tree(2))
        pairs = align(one, other)
        assert len(pairs) == best(one, other) and len({id(a) for a, _ in pairs}) == len({id(b) for _, b in pairs}) == len(pairs)
