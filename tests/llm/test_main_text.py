"""Main text of hand-written pages, built unlike the pages the trees are trained on.  All of them are made up for the test."""

import pytest

from termweave.llm import main_text

SENTENCE = "The committee met on Tuesday to discuss the new budget, which many had expected to fail."
LONG = " ".join([SENTENCE] * 3)
MENU = '<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">About us</a></li><li><a href="/c">News</a></li></ul></nav>'
FOOT = '<footer>Copyright Example Ltd. <a href="/p">Privacy</a></footer>'
STORY = f"<h1>Budget vote</h1><p>{LONG}</p><p>{SENTENCE}</p>"
TOLD = ["Budget vote", LONG, SENTENCE]
PAGES = {
    "name of a neighbour": (f'<div class="content with-sidebar">{STORY}</div>', TOLD),
    "name of a notice": (f'<div class="message-body">{STORY}</div>', TOLD),
    "name of a footer": (f'<article class="legal-news">{STORY}</article>', TOLD),
    "names that tell nothing": (f'<div class="zk-81"><div class="qq">{STORY}</div></div>'
                                '<div class="sidebar"><h3>Related</h3><ul><li><a href="/x">Other vote</a></li></ul></div>', TOLD),
    "no element around it": (STORY, TOLD),
    "links and a list": (
        '<div id="content"><h1>Basalt</h1><p><b>Basalt</b> is a <a href="/v">volcanic rock</a> rich in <a href="/m">magnesium</a>'
        ' and <a href="/i">iron</a>.</p><ul><li><a href="/g">Granite</a>, a coarse rock</li><li><a href="/o">Obsidian</a></li></ul></div>',
        ["Basalt", "Basalt is a volcanic rock rich in magnesium and iron.", "Granite, a coarse rock", "Obsidian"]),
    "heading in a header": (f"<article><header><h1>Budget vote</h1></header><p>{LONG}</p></article>", TOLD[:2]),
    "table": (f"<article><h1>Results</h1><p>{SENTENCE}</p><table><tr><th>Name</th><th>Votes</th></tr><tr><td>Ann</td><td>12</td></tr>"
              "</table></article>", ["Results", SENTENCE, "Name", "Votes", "Ann", "12"]),
    "code": (f"<article><h1>Install</h1><p>{SENTENCE}</p><pre><code>make all\nmake test</code></pre></article>",
             ["Install", SENTENCE, "make all make test"]),
    "comments as articles": (f'<article>{STORY}</article><section id="comments"><article class="comment"><p>{LONG}</p></article></section>',
                             TOLD),
    "nested blog": (
        '<div id="page" class="site"><header id="masthead" class="site-header"><p>My blog</p></header><div id="content" class="site-content">'
        f'<main><article class="post entry"><header class="entry-header"><h1>Budget vote</h1></header><div class="entry-content"><p>{LONG}</p>'
        f'<div class="ad-slot">Buy cheap shoes now</div><p>{SENTENCE}</p></div></article><div id="comments" class="comments-area"><ol><li>'
        '<p>Great post, thanks for writing it!</p></li></ol></div></main></div></div>', TOLD),
    "one short line": ("<article><p>Closed today.</p></article>", ["Closed today."]),
    "only a menu": ("", []),
}


@pytest.fixture(scope="module")
def model():
    return main_text.train_model()


@pytest.mark.parametrize("name", PAGES)
def test_ordinary_pages_keep_their_text(model, name):
    inner, want = PAGES[name]
    page = f'<html><head><title>x</title></head><body class="has-sidebar">{MENU}{inner}{FOOT}</body></html>'
    assert main_text.main_texts([page], model) == ["\n".join(want)]
