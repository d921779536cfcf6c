"""Titles beside the container of the running text, and wrappers with classes of side matter."""

from __future__ import annotations

import pytest

from tracksmith.llm import main_text

TEXT = "The river rose in the night and reached the mill. " * 20
BODY = f"<h1>Title</h1><p>Lead.</p><div class=entry-content><p>{TEXT}</p></div>"
WHOLE = f"Title Lead. {TEXT.strip()}"


@pytest.mark.parametrize("page", [
    f"<body><article>{BODY}</article><div>Other text of the site.</div></body>",
    f"<body><div class=page>{BODY}</div><nav>Menu</nav></body>",
    f"<body><div class='site has-sidebar'><div class=post>{BODY}</div><div class=sidebar>Latest posts</div><div class=comments>{'Nice. ' * 200}</div></div></body>",
    "<body>" + "".join(f"<div class=elementor-widget-container>{part}</div>" for part in ("<h1>Title</h1>", "<p>Lead.</p>", f"<p>{TEXT}</p>")) + "</body>",
])
def test_title_and_lead_stay_with_the_text(page):
    scores = main_text.path_scores(main_text.text_blocks(page))
    assert main_text.extract(page, max(scores, key=scores.get)) == WHOLE


def test_long_comments_stay_side_matter():
    page = f"<body><div class=post><p>{TEXT}</p></div><div class=comments>{'Nice. ' * 500}</div></body>"
    assert main_text.extract(page, None) == TEXT.strip()


@pytest.mark.parametrize("wrap", ["<article>{}</article>", "<div class=post>{}</div>"])
def test_headings_and_code_are_not_judged_by_class(wrap):
    inside = (
        f"<div class='entry-header'><h1>Title</h1></div><h2 class='section-header'>Part</h2><p>{TEXT}</p>"
        "<pre><code>x = 1 <span class='hljs-comment'># one</span></code></pre><div class='share'>Share</div>"
    )
    page = f"<body><div class='site-header'>Site</div>{wrap.format(inside)}<div class=footer>End</div></body>"
    assert main_text.extract(page, None) == f"Title Part {TEXT.strip()} x = 1 # one"
