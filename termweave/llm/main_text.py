"""Extract the main text of web pages with boosted trees over the nodes of the document.

Each element, and each run of text between block boundaries, is a node with features
of its own, of its subtree, of its siblings and of what contains it.  The trees give
each node the odds of holding main text.  Decoding then chooses the likeliest labels
in which nothing inside a rejected node is kept.
"""

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from termweave.llm.boosting import BoostedTrees
from termweave.llm.packed import to_batches

#: Pages made up to train on: the bound of the labelled sample.
TRAINING_PAGES = 600
PAGES_AT_ONCE = 64
BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th
thead tr ul""".split())
#: Elements that hold whole parts of a page.
REGIONS = set("body div section article main header footer aside nav form".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.  Of these only an svg may close itself.
SILENT = "script|style|template|noscript|textarea|select|title|svg|iframe|object|button"
#: An element in the second place is closed by the start of one in the first.
CLOSES = {**dict.fromkeys(BLOCKS, {"p"}), "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"},
          "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
#: Words in tag names, classes, ids and roles, by what they tell.
HINTS = {
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs tabs toolbar pagination pager toc",
    "header": "header masthead banner topbar branding logo",
    "footer": "footer copyright colophon legal",
    "side": "aside sidebar side widget related recommended popular trending complementary more",
    "advert": "ad ads advert advertisement sponsored sponsor promo promoted adsense",
    "notice": "cookie cookies consent notice alert gdpr modal popup overlay dialog banner message",
    "form": "form newsletter subscribe signup login search fieldset label",
    "comments": "comment comments reply replies respond discussion disqus reader",
    "share": "share sharing social follow tags meta",
    "main": "article main content post entry story body text prose",
}
#: Names that say nothing about what an element holds.
PLAIN_NAMES = "wrap inner row col block x1 region unit page-box outer grid"
_HINT_OF = {word: i for i, words in enumerate(HINTS.values()) for word in words.split()}
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>"
    rf"|<({SILENT})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/a-zA-Z][^>]*(?:>|\Z)|[^<]+|<", re.S | re.I)
#: Parts of names that tell what lies beside or around the text, not in the element.
_BESIDE = re.compile(r"\b(?:with|has|no|without|show|hide)[-_][a-z]+", re.I)
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def read_nodes(page: str) -> list[list]:
    """Nodes in page order as [parent, tag, hint bits, text, characters in links]; runs of text have the tag ''.

    The hint of a tag's own name lies len(HINTS) bits above those of its attributes.
    """
    nodes = [[-1, "html", 0, "", 0]]
    stack, open_tags, run, linked, links = [0], {"html": 1}, [], 0, 0

    def end_run() -> None:
        nonlocal linked
        text = " ".join("".join(run).split())
        if text:
            nodes.append([next(n for n in reversed(stack) if nodes[n][1] in BLOCKS), "", 0, text, min(linked, len(text))])
        run.clear()
        linked = 0

    def close(tag: str) -> None:
        nonlocal links
        while True:
            last = nodes[stack.pop()][1]
            open_tags[last] -= 1
            links -= last == "a"
            if last == tag:
                return

    for match in _TOKEN.finditer(page):
        silent, ending, tag, attributes = match.groups()
        if silent or not tag:
            if match[0][0] != "<" or match[0] == "<":
                text = html.unescape(match[0])
                run.append(text)
                linked += len(text.strip()) if links else 0
            continue
        tag = tag.lower()
        if tag in BLOCKS:
            end_run()
        elif tag == "br":
            run.append(" ")
        if ending:
            if open_tags.get(tag) and tag != "html":
                if tag not in BLOCKS and any(nodes[n][1] in BLOCKS for n in stack[-1:]):
                    continue
                close(tag)
            continue
        for other in CLOSES.get(tag, ()):
            if open_tags.get(other) and _near(nodes, stack, other):
                close(other)
        if tag in VOID or tag == "html":
            continue
        hints = 1 << _HINT_OF[tag] + len(HINTS) if tag in _HINT_OF and tag != "body" else 0
        if attributes and tag != "body":
            names = " ".join("".join(a) for a in _ATTRIBUTE.findall(attributes)).lower()
            for word in re.findall(r"[a-z]+", _BESIDE.sub(" ", names)):
                if word in _HINT_OF:
                    hints |= 1 << _HINT_OF[word]
        nodes.append([stack[-1], tag, hints, "", 0])
        stack.append(len(nodes) - 1)
        open_tags[tag] = open_tags.get(tag, 0) + 1
        links += tag == "a"
    end_run()
    return nodes


def _near(nodes: list[list], stack: list[int], tag: str) -> bool:
    """Whether an element of this tag is open with no other container between."""
    for n in reversed(stack):
        if nodes[n][1] == tag:
            return True
        if nodes[n][1] in BLOCKS and nodes[n][1] not in ("p", "td", "th", "dd", "dt"):
            return False
    return False


def features(nodes: list[list]) -> np.ndarray:
    """One row of features per node."""
    n = len(nodes)
    parent = [node[0] for node in nodes]
    chars, linked, inner = [len(node[3]) for node in nodes], [node[4] for node in nodes], [1] * n
    stops = [sum(map(node[3].count, ".,;")) for node in nodes]
    for i in range(n - 1, 0, -1):
        for sums in (chars, linked, inner, stops):
            sums[parent[i]] += sums[i]
    depth, above, children, place, around, titled = ([0] * n for _ in range(6))
    for i in range(1, n):
        p = parent[i]
        around[i] = i if nodes[i][1] in REGIONS else around[p]
        titled[around[i]] |= nodes[i][1] == "h1"
        depth[i], above[i], place[i] = depth[p] + 1, above[p] | nodes[i][2], children[p]
        children[p] += 1
    size, total = np.array(chars, float), max(1, chars[0])
    around = np.array(around)
    siblings = np.array([children[p] if p >= 0 else 1 for p in parent])
    tags = [node[1] or nodes[node[0]][1] for node in nodes]
    in_links, bit = np.array(linked) / np.maximum(size, 1), np.arange(2 * len(HINTS))
    return np.column_stack([
        size, size / total, in_links, size / np.array(inner), np.array(stops) / np.maximum(size, 1),
        size[around], size[around] / total, in_links[around], np.array(titled)[around],
        depth, siblings, np.array(place) / siblings, children, [t == "p" for t in tags], [t in ("li", "td") for t in tags],
        [len(t) == 2 and t[0] == "h" and t[1].isdigit() for t in tags], [node[1] == "" for node in nodes],
        (np.array([node[2] for node in nodes])[:, None] >> bit) & 1, (np.array(above)[:, None] >> bit) & 1]).astype(float)


def decode(nodes: list[list], odds: np.ndarray) -> np.ndarray:
    """The likeliest labels in which every kept node lies in kept nodes only."""
    gain = odds.tolist()
    for i in range(len(nodes) - 1, 0, -1):
        if gain[i] > 0:
            gain[nodes[i][0]] += gain[i]
    kept = np.zeros(len(nodes), bool)
    for i, node in enumerate(nodes):
        kept[i] = gain[i] > 0 and (i == 0 or kept[node[0]])
    return kept


def made_up_page(rng: np.random.Generator) -> str:
    """A page with invented words; those of the main text begin with 'q' so that nodes can be labelled."""
    def words(n: int, main: bool = False) -> str:
        return " ".join("q" * main + "abcdefghijk"[:size] + "." * (stop < 0.12)
                        for size, stop in zip(rng.integers(2, 9, n).tolist(), rng.random(n).tolist()))

    def pick(*options: str) -> str:
        return options[rng.integers(len(options))]

    def some(low: int, high: int) -> int:
        return int(rng.integers(low, high))

    def links(n: int) -> str:
        return "<ul>" + "".join(f'<li><a href="/x">{words(some(1, 4))}</a></li>' for _ in range(n)) + "</ul>"

    def element(tag: str, names: str, inner: str) -> str:
        """A plain tag needs a name that tells what it is; sometimes one of the main text stands beside it."""
        if tag not in ("div", "section"):
            return f"<{tag}>{inner}</{tag}>"
        name = pick(*names.split())
        name = pick(name, name, name, f"{name}-{pick(*HINTS['main'].split())}", f"{pick(*PLAIN_NAMES.split())} {name}")
        return f'<{tag} {pick("class", "id")}="{name}">{inner}</{tag}>'

    def main_element(inner: str) -> str:
        """Names of the main text may be missing, tell nothing, or hold words that elsewhere tell of other things."""
        name, other = pick(*HINTS["main"].split()), pick(*" ".join(HINTS.values()).split())
        tag = pick("article", "article", "main", "div", "div", "section", "")
        if not tag:
            return inner
        names = [name, name, f"{other}-{name}", f"{name} {other}", pick(*PLAIN_NAMES.split())] + ["", f"{other}-x"] * (tag in ("article", "main"))
        return f'<{tag} {pick("class", "id")}="{pick(*names)}">{inner}</{tag}>'

    def prose(n: int) -> str:
        """Words of the main text, some of them in links."""
        kind = rng.random()
        if kind < 0.6:
            return words(n, True)
        if kind < 0.7:
            return f'<a href="/x">{words(min(n, 6), True)}</a> ' + words(max(0, n - 6), True)
        return " ".join(words(some(1, 12), True) + f' <a href="/x">{words(some(1, 4), True)}</a>' for _ in range(1 + n // 9))

    def table() -> str:
        width = some(2, 5)
        rows = ["".join(f"<td>{words(some(1, 5), True)}</td>" for _ in range(width)) for _ in range(some(2, 7))]
        return "<table><tr>" + "".join(f"<th>{words(1, True)}</th>" for _ in range(width)) + "</tr><tr>" + "</tr><tr>".join(rows) + "</tr></table>"

    extras = [
        lambda: element(pick("nav", "div"), HINTS["menu"], links(some(3, 12))),
        lambda: element(pick("header", "div"), HINTS["header"], f"<{(t := pick('p', 'h1', 'div'))}>{words(some(1, 9))}</{t}>" + links(some(0, 5))),
        lambda: element(pick("aside", "div"), HINTS["side"], f"<h3>{words(3)}</h3>" + pick(links(some(2, 9)), f"<p>{words(some(5, 60))}</p>")),
        lambda: element("div", HINTS["advert"], pick(words(some(2, 60)), f"<p>{words(some(2, 60))}</p>")),
        lambda: element("div", HINTS["notice"], f"<p>{words(some(5, 50))}</p>"),
        lambda: element(pick("form", "div"), HINTS["form"], f"<label>{words(2)}</label><input><p>{words(some(3, 30))}</p>"),
    ]

    def comments() -> str:
        tag = pick("div", "li", 'article class="comment"')
        each = [f"<{tag}><b>{words(1)}</b><p>{words(some(4, 80))}</p></{tag.split()[0]}>" for _ in range(some(1, 7))]
        return element(pick("section", "div"), HINTS["comments"], "".join(each))

    after = [
        comments,
        lambda: element(pick("footer", "div"), HINTS["footer"], pick("", "&copy; ") + words(some(2, 40)) + links(some(0, 4))),
        lambda: element("div", HINTS["share"], links(some(2, 5))),
    ]
    parts = [
        lambda: f"<p>{prose(some(1, 140))}</p>", lambda: f"<h2>{words(some(1, 7), True)}</h2>",
        lambda: f"<{(t := pick('ul', 'ol'))}>" + "".join(f"<li>{prose(some(2, 25))}</li>" for _ in range(some(2, 6))) + f"</{t}>",
        lambda: f"<blockquote>{prose(some(5, 50))}</blockquote>", table, lambda: f"<pre>{words(some(2, 60), True)}</pre>",
        lambda: f"<figure><img src='x'><figcaption>{words(some(2, 20), True)}</figcaption></figure>",
        lambda: "<dl>" + "".join(f"<dt>{words(1, True)}</dt><dd>{words(some(2, 20), True)}</dd>" for _ in range(some(1, 5))) + "</dl>",
        lambda: f'<div class="{pick(*PLAIN_NAMES.split())}"><p>{prose(some(5, 90))}</p></div>', lambda: pick(*extras[3:])(),
    ]
    chances = [0.7, 0.08, 0.05, 0.02, 0.03, 0.02, 0.02, 0.02, 0.03, 0.03]
    title = f"<h1>{words(some(1, 12), True)}</h1>"
    inside = [pick(title, title, f"<header>{title}</header>", f"<header>{title}<p>{words(some(2, 20), True)}</p></header>")] * (rng.random() < 0.9)
    inside += [parts[i]() for i in rng.choice(len(parts), some(0, 14), p=chances)]
    inside = inside or [f"<p>{words(some(1, 140), True)}</p>"]
    if rng.random() < 0.15:
        inside.append(after[0]())
    main = main_element("".join(inside))
    first = [e() for e in extras if rng.random() < 0.45]
    last = [e() for e in (*extras[2:], *after) if rng.random() < 0.4]
    rng.shuffle(first)
    body = "".join(first) + main + "".join(last)
    if rng.random() < 0.3:
        body = f'<div class="{pick(*PLAIN_NAMES.split())}">{body}</div>'
    return f"<html><body>{body}</body></html>"


def train_model(pages: int = TRAINING_PAGES, seed: int = 5) -> BoostedTrees:
    """Trees trained on made-up pages; a container is main text if something in it is."""
    rng, x, y = np.random.default_rng(seed), [], []
    for _ in range(pages):
        nodes = read_nodes(made_up_page(rng))
        label = np.array([node[3][:1] == "q" for node in nodes], float)
        for i in range(len(nodes) - 1, 0, -1):
            label[nodes[i][0]] = max(label[nodes[i][0]], label[i])
        x.append(features(nodes))
        y.append(label)
    return BoostedTrees(np.concatenate(x), np.concatenate(y))


def main_texts(pages: list[str], model: BoostedTrees) -> list[str]:
    """The main text of each page."""
    parsed = [read_nodes(page) for page in pages]
    odds = model.log_odds(np.concatenate([features(nodes) for nodes in parsed]))
    return ["\n".join(node[3] for node, keep in zip(nodes, decode(nodes, own)) if keep and node[3])
            for nodes, own in zip(parsed, np.split(odds, np.cumsum([len(nodes) for nodes in parsed])[:-1]))]


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of each page: its main blocks in page order, joined by line ends.

    Character references are decoded and white space in a block becomes one space.  Null
    and empty pages, and pages without main text, give an empty text.  Repeated rows give
    repeated results.
    """
    model = model or train_model()
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for start in range(0, batch.num_rows, PAGES_AT_ONCE):
                    page_id, url, page = batch.slice(start, PAGES_AT_ONCE).columns
                    yield from zip(page_id.to_pylist(), url.to_pylist(),
                                   main_texts([p or "" for p in page.to_pylist()], model))
        return to_batches(rows(), schema, 500)

    return pages.select("page_id", "url", "html").mapInArrow(extracted, "page_id long, url string, text string")
