"""Parts of made-up pages that aren't the article, by the names that sites give them, and broken pages."""

import time

import pytest

from feedlens.llm.html_text import main_text

ARTICLE = [f"Paragraph {i} of the article, with commas, and enough words to fill more than a line." for i in range(5)]
BODY = "".join(f"<p>{p}</p>" for p in ARTICLE)
NAMES = ["cookie-notice", "cookie-banner", "ad-container", "ad-slot", "ad-300x250", "advertBox", "comment-list", "comments-area",
         "user-comments", "disqus_thread", "sidebar-left", "right-sidebar", "site-footer", "nav-links", "breadcrumbs",
         "newsletter-signup", "subscribe-box", "share-buttons", "social-links", "related-posts", "search-form", "promo-block", "privacy-notice"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("page", ["<article>{}</article>", "<div>{}</div>", "<div><div>{}</div></div>"])
def test_named_parts_are_left_out(name, page):
    part = f'<div class="x1 {name}"><p>Something else, with a comma, that nobody came for.</p></div>'
    for inside in (part + BODY, BODY + part, BODY.replace("</p><p>Paragraph 2", f"</p>{part}<p>Paragraph 2")):
        assert main_text(page.format(inside)) == "\n".join(ARTICLE)
    assert main_text(page.format(BODY) + part) == "\n".join(ARTICLE)


@pytest.mark.parametrize("name", ["content has-sidebar", "related-work", "search-and-replace", "no-comments", "shared-memory",
                                  "post-with-ads", "layout menu-open"])
def test_names_that_only_hold_such_a_word_stay(name):
    assert main_text(f'<div><div class="{name}">{BODY}</div><p>The end, at last.</p></div>') == "\n".join([*ARTICLE, "The end, at last."])


@pytest.mark.parametrize("page", [
    "<div>" * 100_000 + BODY, "<b>" * 100_000 + BODY + "<hr>x" * 1000, "<p " * 100_000, "<li><ul>" * 50_000 + BODY,
    "<span>" * 50_000 + "</i>" * 50_000 + BODY, "<header>" * 50_000 + BODY, "<a \"" * 100_000, "<!-- " * 100_000])
def test_broken_pages_take_seconds(page):
    begun = time.process_time()
    main_text(page)
    assert time.process_time() - begun < 10
