"""Main text of pages built here from parts whose text is known."""

from __future__ import annotations

import html
import random
import time

import pytest

from tablelens.llm import html_text

STORY = "The story of the house is one that has been told by many in the town and it is a long one."
LINKS = "<ul><li><a href=/1>First link</a><li><a href=/2>Second link</a><li><a href=/3>Third link</a></ul>"


@pytest.mark.parametrize(
    "page, text",
    [
        (f'<p>Start of it.</p><img alt="17" monitor"><p>{STORY}</p><p class="a">End.</p>', f"Start of it. {STORY} End."),
        (f"<p>{STORY}<img alt='a > b' title=it's><p>{STORY}", f"{STORY} {STORY}"),
        ("<h1>Open today</h1><p>From nine to five.</p>", "Open today From nine to five."),
        (f"{LINKS}<p>From nine to five.</p>{LINKS}", "From nine to five."),
        (f"<form id=page><div>{LINKS}<p>{STORY}</p></div></form>", STORY),
        (f"<form id=page><nav>Menu</nav><article><p>{STORY}</p></article></form>", STORY),
        (f"<article><p>{STORY}</p><form>Your address <input> to get news</form></article>", STORY),
        (f"<p>{STORY} {STORY}</p><form><p>I agree that all of the news is sent to me and that it is read by me.</p></form>", f"{STORY} {STORY}"),
        (f"<p>{STORY}</p><a href=/x><div><h3>Another</h3><p>{STORY}</p></div></a>", STORY),
        (f"<p><a href=/x>A link never closed</p><p>{STORY}</p>", STORY),
        (f"<div><p>{STORY}</p></div><article><a href=/1>A teaser</a></article><article><a href=/2>Another one</a></article>", STORY),
        (f"<p>{STORY}</p><article><h1><a href=/>Title</a></h1><p>{STORY}</p><p>By us.</p></article>", f"Title {STORY} By us."),
    ],
)
def test_rules(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("marked", [True, False])
def test_pages_built_from_known_texts(marked):
    """Paragraphs in random order with other regions between; each text comes out once, in order."""
    beside = ["<nav>{}</nav>", "<div class=sidebar><p>{}</div>", "<footer>{}</footer>", "<form><p>{}</form>", "<script>var a = '<p>{}</p>'</script>", "<!-- <p>{} -->", "<div id=comments><p>{}</div>"]
    words = "the of and is in it house & town <old> café 中".split()
    random.seed(int(marked))
    for _ in range(100):
        page, want = [], []
        for _ in range(random.randint(1, 8)):
            text = " ".join(random.choices(words, k=random.randint(40, 90)))
            page.append(f"<p>{html.escape(text)}" + random.choice(["</p>", "\n"]))
            want.append(text)
            page.append(random.choice(beside).format("Some words of no use") if random.random() < 0.5 else "")
        body = "".join(page)
        assert html_text.main_text(f"<body>{LINKS}<main>{body}</main>" if marked else f"<body>{LINKS}{body}") == " ".join(want)


@pytest.mark.parametrize("part", ['<p a="b" ', "<svg a='b' ", "<a href=", '="', "<form>", "<div><a href=x>y", "<", "= "])
def test_time_grows_with_the_page_alone(part):
    start = time.monotonic()
    html_text.main_text(part * 20_000)
    assert time.monotonic() - start < 5
