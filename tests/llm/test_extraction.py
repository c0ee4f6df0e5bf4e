"""Whole articles from pages of several layouts. All pages here are made up for the tests."""

import time

import pytest

from pluvio.llm.extraction import extract_text
from pluvio.llm.html_blocks import read_page

BODY = "<p>" + "A long paragraph of the article. " * 20 + "</p>"
TEXT = " ".join(("A long paragraph of the article. " * 20).split())


def own_text(source):
    page = read_page(source)
    return page.text({page.main_container()})


@pytest.mark.parametrize("outer", ["article", "main", "div class=story"])
def test_heading_and_lead_beside_the_body_stay(outer):
    page = f"<body><nav>menu</nav><{outer}><h1>Head</h1><p>Lead.</p><div class=body>{BODY}</div></{outer.split()[0]}><footer>foot</footer></body>"
    assert own_text(page) == f"Head\n\nLead.\n\n{TEXT}"


@pytest.mark.parametrize("header", ["header class=entry-header", "div class=article-header", "div class=header"])
def test_header_of_an_article_stays(header):
    page = f"<body><article><{header}><h1>Head</h1></{header.split()[0]}>{BODY}</article></body>"
    assert own_text(page) == f"Head\n\n{TEXT}"


@pytest.mark.parametrize("names", ["content has-sidebar", "comments-open", "widget"])
def test_wrapper_named_after_an_aside_keeps_its_article(names):
    page = f"<body><div class='{names}'><h1>Head</h1>{BODY}<div class='comment-list'><p>nice</p></div></div><div class=site-footer>foot</div></body>"
    assert own_text(page) == f"Head\n\n{TEXT}"


def test_path_of_the_host_with_little_text_is_passed_over():
    page = f"<body><div class=teaser><p>Short.</p></div><div class=story>{BODY}</div></body>"
    assert extract_text(page, ["body/div.teaser"]) == TEXT


@pytest.mark.parametrize("extra", ["<ul><li>One</li><li>Two</li></ul>", "<div class=byline>By A. Writer</div>", "<section><p>Closing words.</p></section>"])
@pytest.mark.parametrize("outer", ["div class=story", "section", "article", "span"])
def test_blocks_of_any_kind_beside_the_body_stay(outer, extra):
    page = f"<body><nav>menu</nav><{outer}><h1>Head</h1><p>Lead.</p>{extra}<div class=body>{BODY}</div>{extra}</{outer.split()[0]}><footer>foot</footer></body>"
    inner = {"<u": "One\n\nTwo", "<d": "By A. Writer", "<s": "Closing words."}[extra[:2]]
    assert own_text(page) == f"Head\n\nLead.\n\n{inner}\n\n{TEXT}\n\n{inner}"


def test_deeply_nested_page_is_read_in_time():
    depth = 20_000
    page = "<div class=a>" * depth + BODY + "</p></em></section>" * 1000 + "</div>" * depth
    start = time.process_time()
    assert own_text(page) == TEXT and extract_text(page, ["div.a"]) == TEXT
    assert time.process_time() - start < 4
