"""Page texts: templates found by alignment, broken pages, independence of partitioning."""

import random
import time

from tillroll.llm import html_text

COLUMNS = "page_id long, url string, html string"


def story(n: int, prose) -> str:
    """A made-up page whose article repeats a phrase of the site without a telling name."""
    return (
        f"<div>Daily Paper</div><article><h1>{prose(4, n)}</h1><div>Read this story aloud</div>"
        f"<p>{prose(30 + n, 100 + n)}</p><p>{prose(20, 200 + n)}</p></article><div>Call 555</div>"
    )


def test_phrase_repeated_inside_articles_is_template(prose):
    texts = html_text.extract_texts([story(n, prose) for n in range(6)])
    assert texts == [f"{prose(4, n)}\n\n{prose(30 + n, 100 + n)}\n\n{prose(20, 200 + n)}" for n in range(6)]


def test_copies_of_an_article_are_no_template(prose):
    copies = [story(1, prose).replace("</article>", f"<p>{n}</p></article>") for n in range(20)]
    for n, text in enumerate(html_text.extract_texts([*copies, story(2, prose)])[:20]):
        assert text.split("\n\n") == [prose(4, 1), "Read this story aloud", prose(31, 101), prose(20, 201), str(n)]


def test_alignment_finds_the_most_pairs():
    """Against a plain recursion over all ways to match children in order."""

    def size(a, b) -> int:
        if a.tag != b.tag or a.names != b.names:
            return 0

        def lists(left, right) -> int:
            if not left or not right:
                return 0
            both = size(left[0], right[0])
            return max(lists(left[1:], right), lists(left, right[1:]), both + lists(left[1:], right[1:]) if both else 0)

        return 1 + lists(a.elements(), b.elements())

    rng = random.Random(5)

    def tree(depth: int) -> str:
        tag = rng.choice(["div", "section", "b"])
        return f"<{tag}>{''.join(tree(depth - 1) for _ in range(rng.randint(0, 3) if depth else 0))}x</{tag}>"

    for _ in range(100):
        a, b = (html_text.parse(tree(2) + tree(2)) for _ in range(2))
        a.seal()
        b.seal()
        assert len(html_text.align(a, b)) == size(a, b)


def test_broken_pages_take_little_time():
    rows = "".join(f"<tr><td>{{}}{i}</td></tr>" for i in range(400))
    pages = [
        "<font>" * 10_000 + "<article><p>one</p><font>two</font></article>",
        "<div>" * 10_000 + "<article><p>one</p></article>",
        "<a b=\"x " * 125_000,
        "<a b='\" " * 125_000 + ">end",
        "<div>" * 300 + "</i>" * 200_000 + "end",
        *[f"<table>{rows.format(*[k] * 400)}</table>" for k in range(4)],
    ]
    start = time.process_time()
    texts = html_text.extract_texts(pages)
    assert time.process_time() - start < 20
    assert texts[0] == "one\n\ntwo" and texts[1] == "one" and texts[4] == "end"


def test_result_does_not_depend_on_partitions(spark, prose):
    rows = [(n, f"http://paper.test/{n}", story(n, prose)) for n in range(90)] + [(None, None, None), (1, "http://b.test", "x")]
    pages = spark.createDataFrame(rows, COLUMNS)
    found = [sorted(map(str, html_text.main_text(pages.repartition(k)).collect())) for k in (1, 7)]
    assert found[0] == found[1] and len(found[0]) == 92
    assert not any("aloud" in row or "Paper" in row for row in found[0])
