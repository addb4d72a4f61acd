"""Page text and vector links against plain versions, on small rows made up for the tests."""

import numpy as np
import pytest
from flowlens.llm import html_text, vector_links
from flowlens.llm.components import components

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="<p>x</p>";</script></head>
<body><header>Site name</header><nav><ul><li><a href="/a">one</a><li><a href="/b">two</a></ul></nav>
<div class="cookie-notice">We use cookies</div><!-- <p>no</p> -->
<article><h1>Title &amp; more</h1><p>First&nbsp;<b>bo</b>ld
 line.<br>Next<p>Second &lt;p&gt; &copy 2024 a < b.<aside>Read also</aside>
<div class='ad'>Buy</div><p>Third.</p><form><p>Mail</p><input name=x></form><ul><li>item one<li>item two</ul>
<section id="comments"><p>I disagree with all of this and say so at length.</p></section></article>
<footer>&copy; site</footer></body></html>"""
TEXT = "Title & more First bold line. Next Second <p> © 2024 a < b. Third. item one item two"


def test_articles_are_extracted_whole(spark):
    pages = [(1, "u", PAGE), (2, "u", PAGE[: PAGE.index("Third")]), (3, None, None), (4, "", ""), (None, "x", "no markup"), (5, "y", "<nav>a</nav>")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "'clash' as text")
    weights = html_text.fit_weights(df)
    assert weights["p"] > 0 and all(-4 <= w <= 4 for w in weights.values())
    rows = {r.page_id: r.text for r in html_text.extract_text(df, weights).collect()}
    assert rows == {1: TEXT, 2: TEXT[: TEXT.index(" Third")], 3: "", 4: "", None: "no markup", 5: ""}
    assert html_text.extract_text(df.where("false"), weights).count() == 0
    assert html_text.fit_weights(df.where("false")) == {"word": 1.0}


def test_copies_of_a_page_count_once(spark):
    name = "x-" + "long" * 10
    other = f"<main><p>a b c</p></main><{name}>d e</{name}>"
    one = spark.createDataFrame([(1, "u", PAGE), (2, "v", other)], "page_id long, url string, html string")
    copies = one.union(spark.createDataFrame([(k, "u", PAGE) for k in range(3, 40)], one.schema)).repartition(5)
    weights = html_text.fit_weights(one)
    assert html_text.fit_weights(copies) == weights and weights[name] < 0
    assert len(html_text.fit_weights(copies, rows=1)) < len(weights)


def test_the_best_run_is_that_of_all_runs():
    rng = np.random.default_rng(3)
    weights = {"word": 1.0, "p": 1.5, "li": -2.0, "td": 0.5, "<p>": -1.0, "<li>": -1.5, "h2": -0.5}
    for _ in range(200):
        kinds = rng.choice(["p", "li", "h2", "td"], rng.integers(1, 9))
        page = "".join(f"<{k}>{' '.join(['w' + str(n)] * rng.integers(1, 6))}</{k}>" for n, k in enumerate(kinds))
        found = [(t, (t.count(" ") + 1) * weights[e] + weights.get(f"<{e}>", 0)) for t, e, _ in html_text.blocks(page)]
        sums = {(a, b): sum(v for _, v in found[a:b]) for a in range(len(found)) for b in range(a + 1, len(found) + 1)}
        text = html_text.main_text(page, weights)
        runs = {" ".join(t for t, _ in found[a:b]): total for (a, b), total in sums.items()}
        assert runs[text] == max(sums.values()) if text else max(sums.values()) <= 0


def test_names_with_a_word_of_menus_keep_their_text():
    kept = """<h2 id="social-impact">One</h2><section id="related-work"><h3 id=search>two</h3><p class="share-price">three</p></section>
    <section id="navigation">four</section><p id="menu">five</p><div class="section" id="cookies">six</div><b data-role="search">seven</b>"""
    gone = """<div class="wide share-buttons">no</div><ul class="related-posts"><li>no</ul><div role="navigation">no</div>
    <p class="ad">no</p><div class="cookie-notice">no</div><div id="comments">no</div>"""
    for page in (f"<article>{kept}{gone}</article>", f"<body>{kept}{gone}<div id='main-menu'>no</div></body>"):
        assert " ".join(text for text, _, _ in html_text.blocks(page)) == "One two three four five six seven"
    assert [t for t, _, _ in html_text.blocks("<main><div id='search'>Search</div></main>")] == ["Search"]


def test_links_are_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "BLOCK_ROWS", 60)
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(240, 24)).astype(np.float32)
    for k in range(0, 120, 2):  # near copies around the threshold
        rows[k + 1] = rows[k] + rng.normal(size=24) * rng.uniform(0.2, 0.7)
    rows[200:210] = rows[0]
    rows[210] = 3 * rows[0]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None, *[1.0] * 23], [float("inf")] * 24, [1.0, 2.0]]
    data = [(i, r.tolist(), i % 3) for i, r in enumerate(rows)] + [(500 + i, v, 0) for i, v in enumerate(odd)]
    df = spark.createDataFrame(data, "vec_id long, embedding array<float>, links int").repartition(3)
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, True)
    reach = np.linalg.matrix_power(linked.astype(float), 16) > 0
    expected = {i: (int(linked[i].sum()) - 1, int(reach[i].argmax())) for i in range(len(rows))}
    expected |= {500 + i: (0, 500 + i) for i in range(len(odd))}
    out = vector_links.link_vectors(df).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in out} == expected and len(out) == len(data)
    assert vector_links.link_vectors(df.where("false")).count() == 0


@pytest.mark.parametrize("dimensions", [3, 64, 1200])
def test_rounded_products_miss_nothing_at_the_threshold(dimensions):
    rng = np.random.default_rng(dimensions)
    left = rng.normal(size=(50, dimensions))
    right = left + rng.normal(size=left.shape) * 0.484  # cosines close to 0.9
    exact = (left / np.linalg.norm(left, axis=1)[:, None]) @ (right / np.linalg.norm(right, axis=1)[:, None]).T
    a, b = vector_links.tile_links(left, right, 0.9)
    assert set(zip(a.tolist(), b.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(exact >= 0.9))))


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (300, 299), (None, 1)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 260)]} | {299: 299, 300: 299}
