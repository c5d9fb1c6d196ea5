"""Secrets and page texts: plain restatements and layouts that mislead. All credentials and pages here are made up."""

import hashlib
import random
import re
import time

import pytest

from gridlens.llm import jobs, pages, secrets

LONG = "A plain sentence of the story that runs on for a while. " * 4


def plain_spans(text):
    """The known shapes, character by character where that is simple enough."""
    found = []
    shape = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for kind, pattern, group, least in (("assign", shape, 1, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)):
        found += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, m in
                  ((("assign", "access", "hex").index(kind), m) for m in re.finditer(pattern, text)) if len(m[group]) >= least]
    return [s for _, _, s in sorted(found)]


def test_report_of_known_shapes_equals_plain_search(spark, scratch):
    rng = random.Random(4)
    bits = ["password", "Token", "api_key", "APIKEY", "secret", ":", "=", " ", "  ", '"', "'", "AKIA", "ABCD1234EFGH5678", "deadbeef" * 3,
            "0123456789abcdef", "word", "é", "\n", "a.b-c", "x", "==", "&"]
    texts = ["".join(rng.choices(bits, k=40)) for _ in range(300)] + [None, "", "token=abcdef", "AKIA" + "A" * 16, "f" * 24]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in jobs.document_secrets(spark, scratch).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        wanted = plain_spans(text or "")
        assert got[i].base_sha256 == hashlib.sha256(",".join(wanted).encode()).hexdigest()
        assert [got[i][f"n_{k}"] for k in ("assign", "access", "hex")] == [sum(s.startswith(k) for s in wanted) for k in ("assign", "access", "hex")]
        assert [s for s in got[i].spans.split(",") if s and not s.startswith("literal")] == wanted


@pytest.mark.parametrize("text, found", [
    ('password = """Winter24!kz#Q8vT$pl"""', ["Winter24!kz#Q8vT$pl"]),
    ('{"client_secret": {"value": "Zk3v!QpL8xT2mN"}}', ["Zk3v!QpL8xT2mN"]),
    ('{"client": {"value": "Zk3v!QpL8xT2mN"}}', []),
    ("sort_key = row.created_At2", []),
    ('KEY = "Zk3v!QpL8xT2mN"\napi_token = KEY', ["Zk3v!QpL8xT2mN"]),
    ("https://host/?db_pwd=Zk3vQpL8xT2mN&page=1", ["Zk3vQpL8xT2mN"]),
    ('note = "no end\ndb_pwd: Zk3vQpL8xT2mN', ["Zk3vQpL8xT2mN"]),
])
def test_assigned_literals(text, found):
    assert [text[slice(*s)] for s in sorted(set(secrets.assigned_literals(text)))] == found
    assert all(f not in secrets.redact(text) for f in found)


@pytest.mark.parametrize("unit", ["a=1&", "a:", '="\\"', "a:{", "='\"", "token=abcDEF123 ", '="""', "password    ", "a = "])
def test_time_grows_with_the_length_of_a_text(unit):
    def seconds(size):
        text = unit * (size // len(unit))
        start = time.process_time()
        secrets.secret_spans(text)
        return time.process_time() - start

    seconds(10_000)
    assert seconds(800_000) < 40 * max(seconds(100_000), 0.02)  # 64 times if it grew with the square


def test_comments_and_sidebars_stay_out_when_marked_as_articles():
    comments = f'<div id="comments"><article><p>{LONG}comment</p></article><article>{LONG}comment</article></div>'
    assert pages.main_text(f"<article><p>{LONG}</p></article>{comments}") == LONG.strip()
    assert pages.main_text(f"<div><p>{LONG}</p></div>{comments * 3}") == LONG.strip()
    assert pages.main_text(f"<main><p>{LONG}</p></main><aside><article><p>{LONG}</p></article></aside>") == LONG.strip()


@pytest.mark.parametrize("around", ['<div class="content has-sidebar">{}</div>', "<div class='no-sidebar'>{}</div>",
                                    '<form action="/page">{}<input name="state"></form>', '<div class="promo page">{}</div>'])
def test_elements_around_the_whole_story_are_no_side_matter(around):
    story = f"<p>{LONG}</p><p>Short.</p><p>{LONG}</p>"
    assert pages.main_text("<nav><a href=/>Home</a></nav>" + around.format(story)) == "\n".join([LONG.strip(), "Short.", LONG.strip()])


def test_short_paragraphs_at_the_edges_belong_to_the_story():
    short = ["Yes.", "No.", "Why?", "So it ends."]
    story = "".join(f"<p>{x}</p>" for x in ["First.", "Then.", "Next.", "Last.", LONG, *short])
    page = f"<div><p>Not this.</p></div><div>{story}</div><div>All rights reserved</div>"
    assert pages.main_text(page) == "\n".join(["First.", "Then.", "Next.", "Last.", LONG.strip(), *short])


def test_stray_quotes_do_not_break_tags():
    assert pages.main_text(f'<p>{LONG}<img alt="5" tall">and on</p><p title=\'a > b\'>End.</p>') == LONG + "and on\nEnd."


def test_pages_of_any_size_and_nesting():
    deep = "<div>" * 20_000 + LONG + "</div>" * 20_000
    assert pages.main_text(deep) == LONG.strip()
    assert pages.main_text("<p>" * 20_000 + LONG) == LONG.strip()
    assert len(pages.main_text(f"<p>{LONG}</p>" * 5_000).split("\n")) == 5_000
