"""Personal data, page texts and shards; all names, numbers and pages are made up for the tests."""

import random
import re
import time
from collections import Counter

import pytest

from comptide.llm.page_text import main_text, minimum_cut
from comptide.llm.personal_data import SCORED, SURE, find_spans, redact
from comptide.llm.sharding import document_key, fill_table, place, write_shards
from tests.llm.rows import odd_rows, table


def _plain_spans(text):
    """Emails, addresses, cards and phones by the plain patterns."""
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m.group().split(".")):
            out.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m.group() if c not in " -"]
        odd, even = digits[::-1][::2], digits[::-1][1::2]
        if 13 <= len(digits) <= 19 and (sum(odd) + sum(sum(divmod(2 * d, 10)) for d in even)) % 10 == 0:
            out.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= sum(c in "0123456789" for c in m.group()) <= 15:
            out.append(("phone", *m.span()))
    return out


def test_spans_agree_with_the_plain_patterns(spark):
    rng = random.Random(5)
    signs = ["1", "2", "55", "4", "0", "-", " ", ".", "@", "a", "b_", "é", "😀", "+", "(", ")", "\n", "x@y.zz", "+45 12 34 56 78",
             "4111 1111 1111 1111", "10.0.0.1", "%"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(1500)]
    texts += ["7" * 50_000, "a" * 50_000, "1 " * 20_000, "a@" + "b." * 20_000, "a@b" + ".c" * 20_000] + [t for _, t in odd_rows()]
    for r in find_spans(table(spark, list(enumerate(texts)))).collect():
        assert [(s.kind, s.start, s.end) for s in r.sure] == _plain_spans(texts[r.doc_id] or "")


def test_texts_without_a_sign_have_no_match(spark):
    """Texts are made of invented pieces of each kind, whole and cut."""
    rng = random.Random(6)
    pieces = ["a@b.cc", "10.0.0.1", "4111 1111-1111 1111", "+45 12345678", "DE89 3704 0044 0532 0130 00", "NO9386011117947",
              "(555) 123-4567", "55 1234567", "078-05-1120", " ", " ", "x", "7", ".", "-", "é"]
    texts = ["".join(p[: rng.choice((99, 99, len(p) - 1))] for p in rng.choices(pieces, k=rng.randint(0, 5))) for _ in range(3000)]
    docs = table(spark, list(enumerate(texts))).cache()
    for kind in SURE + SCORED:
        found = docs.filter(docs.text.rlike(kind.pattern))
        assert found.count() > 50 and found.filter(~docs.text.rlike(kind.sign)).isEmpty(), kind.name
    docs.unpersist()


def test_context_and_checksums_decide_on_other_kinds(spark):
    texts = ["pay to account GB82 WEST 1234 5698 7654 32 now", "pay to account GB83 WEST 1234 5698 7654 32 now",
             "call me: phone 555 123 4567 today", "lot 555 123 4567 of the sale", "my ssn is 078-05-1120.", "part 078-05-1120."]
    found = {r.doc_id: [s.kind for s in r.scored] for r in find_spans(table(spark, list(enumerate(texts)))).collect()}
    assert found == {0: ["iban"], 1: [], 2: ["local_phone"], 3: [], 4: ["national_id"], 5: []}


def test_account_numbers_end_where_their_country_says(spark):
    """Words and codes in capitals around a number are no part of it."""
    number, spaced = "DE89370400440532013000", "DE89 3704 0044 0532 0130 00"
    texts = [f"IBAN {number} Please pay", f"IBAN {spaced} BIC COBADEFFXXX", f"{number} 12 EUR", f"SE10 {spaced}",
             f"NO93 8601 1117 947 A, {number} OR GB82 WEST 1234 5698 7654 32 NOW", f"{number}X", "DE88370400440532013000 Please",
             f"AB12 de89 DE8 {number} DE89"]
    found = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.scored] for r in find_spans(table(spark, list(enumerate(texts)))).collect()}
    assert found == {0: [number], 1: [spaced], 2: [number], 3: [spaced],
                     4: ["NO93 8601 1117 947", number, "GB82 WEST 1234 5698 7654 32"], 5: [], 6: [], 7: [number]}


def test_one_telling_word_counts_for_a_list(spark):
    phones = [f"555-{i}23-4567" for i in range(1, 9)]
    texts = ["Phone: 555-123-4567 or 555-987-6543", "Phones: " + ", ".join(phones), "SSN 078-05-1120 and 078-05-1121",
             "Phone: 555-123-4567. Of the many lots on sale today we liked 555-987-6543"]
    found = {r.doc_id: len(r.scored) for r in find_spans(table(spark, list(enumerate(texts)))).collect()}
    assert found == {0: 2, 1: 8, 2: 2, 3: 1}
    assert redact(table(spark, [(1, texts[0])])).first().text == "Phone: [local_phone] or [local_phone]"


def test_redaction_covers_overlapping_spans(spark):
    row = redact(table(spark, [(1, "é Write to ann@x.org or +45 12 34 56 78, from 10.1.2.3.")])).first()
    assert row.text == "é Write to [email] or [phone], from [ip]."
    assert row.n_chars == len(row.text)


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Home</a></header>
<div id="cookie-notice">We use cookies to improve this site for everyone.</div><nav><ul><li><a href=/a>News</a></ul></nav>
<ARTICLE><header><h1>Big &amp; title</h1></header><p>First para&nbsp;graph with <b>bold</b> text, long enough
for prose.<script>var t="</p>";</script><p>Short.<div class='ad'>Buy this fine thing today, dear reader.</div><p>Last words.</article>
<div class="comments"><p>A long comment that reads just like prose, does it not?</p></div>
<aside>Stories you may like to read today.</aside><form><label>Name</label></form><footer>(c) 2020</footer> <a cut"""


def test_page_keeps_the_article_alone():
    assert main_text(PAGE) == ("Big & title\n\nFirst para graph with bold text, long enough for prose.\n\nShort.\n\nLast words.")


def test_long_attributes_are_no_text():
    for quote in "\"'":
        value = "a > b " * 2000 + "tail"
        assert main_text(f"<article><p data-x={quote}{value}{quote}>Real text of the page.</p></article>") == "Real text of the page."
    assert main_text('<article><p title="open>Real text of the page.</p></article>') == "Real text of the page."


def test_page_without_telling_names():
    body = "".join(f"<div><p>Sentence number {i} of this page is long enough to be read as prose.</p></div>" for i in range(4))
    page = f"<div><a href=/>One</a></div><div><a href=/>Two</a></div>{body}<div><a href=/>Imprint</a></div>"
    assert main_text(page).count("\n\n") == 3 and "Imprint" not in main_text(page)


def test_cut_has_the_lowest_cost():
    rng = random.Random(1)
    for _ in range(150):
        n = rng.randint(1, 7)
        terminal = [rng.uniform(-3, 3) for _ in range(n)]
        edges = {(i, j): rng.uniform(0, 2) for i in range(n) for j in range(i + 1, n) if rng.random() < 0.5}

        def cost(sides, terminal=terminal, edges=edges):
            own = sum(max(t, 0) if not side else max(-t, 0) for t, side in zip(terminal, sides, strict=True))
            return own + sum(c for (a, b), c in edges.items() if sides[a] != sides[b])

        best = min(cost([bool(k >> i & 1) for i in range(n)]) for k in range(2**n))
        assert abs(cost(minimum_cut(terminal, edges)) - best) < 1e-6


def test_slots_are_even_and_mostly_stay():
    names = [f"s{i}" for i in range(20)]
    whole, less = fill_table(names, 5003), fill_table(names[:-1], 5003)
    sizes = Counter(whole)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    moved = sum(a != b for a, b in zip(whole, less, strict=True) if a != 19)
    assert moved < 0.1 * 5003


def test_shards_hold_every_row_once(spark, tmp_path):
    docs = table(spark, odd_rows())
    placed = {(r.doc_id, r.shard) for r in place(docs, document_key(), ["doc_id"], ["x", "y", "z"], 101).collect()}
    assert len({i for i, _ in placed if i is not None}) == sum(i is not None for i, _ in placed)
    write_shards(docs, str(tmp_path / "shards"), ["x", "y", "z"], 101)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert Counter(map(str, back.select(docs.columns).collect())) == Counter(map(str, docs.collect()))


PROSE = "".join(f"<p>Sentence number {i} of this page is long enough to be read as prose.</p>" for i in range(4))


@pytest.mark.parametrize("page", [
    "<body class='right-sidebar'>{}</body>",
    "<body class='right-sidebar'><article>{}</article></body>",
    "<form action=/page><div>{}</div></form>",
    "<form id=aspnetForm><nav>Menu</nav><main><div class='layout has-sidebar'>{}</div></main></form>",
    "<article class='post share-enabled comments-open'>{}</article>",
    "<div class='page right-sidebar'><div class=entry-content>{}</div></div>",
    "<article>{}<div class=comments><p>A reader wrote this long comment, with many words, below the article.</p></div></article>",
    "<article>{}</article><div id=comments><article class=comment-body><p>A reader wrote this comment below it.</p></article></div>",
    "<main>{}<form><p>We will never share your address with anybody else, ever.</p><label>Name</label></form></main>",
    "<article>{}<div class=post-share>Share this with all of your friends and family today.</div></article>",
    "<div class=cookieBanner><p>We use cookies on this site, as all others do as well.</p></div><article>{}</article>",
])
def test_frames_keep_their_article(page):
    heading = "<h2 id='search-results'>Results of the search</h2>"
    assert main_text(page.format(heading + PROSE)) == main_text(f"<article>{heading}{PROSE}</article>")
    assert main_text(page.format(heading + PROSE)).count("\n\n") == 4


def test_neighbours_decide_on_a_doubtful_line():
    assert "A short line" in main_text(f"<div>{PROSE}<div>A short line</div>{PROSE}</div>")
    assert main_text("<div><div>A short line</div></div>") == ""


def test_pages_without_content_are_empty():
    assert main_text("<nav>A menu</nav><div class=cookie><p>We use cookies on this site, as others do.</p></div>") == ""


def test_many_doubtful_blocks_take_little_time():
    kinds = ["some words stand here", "and some more of them end here.", "<a href=/>link</a>", "x"]
    rng = random.Random(2)
    page = "".join(f"<div>{rng.choice(kinds)}</div>" for _ in range(50_000))
    start = time.process_time()
    main_text(page)
    minimum_cut([rng.uniform(-1, 1) for _ in range(50_000)], {(i, i + 1): 1.0 for i in range(49_999)})
    assert time.process_time() - start < 20
