"""URL filters, archive conversion and main-text extraction."""

import base64
import gzip
import hashlib

import pytest

from cutover.llm import arc_conversion, html_extraction, url_filters
from cutover.llm.labelled_pages import labelled_pages
from cutover.sources.tables import work_folder


def test_url_rules_and_exact_list(spark, monkeypatch):
    urls = {
        1: "http://A.example.NET/en/x", 2: "https://example.net", 3: "https://b.net/de", 4: "ftp://example.com/de/?q=://z",
        5: "http://x.org/fr/1", 6: "http://notnet/a", 7: None, 8: "no scheme", 9: "http://bad7.org/a",
    }
    rows = [(k, u, "x") for k, u in urls.items()] + [(100 + k, f"http://{'bad' if k % 3 else 'fine'}{k}.org/", "x") for k in range(3000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    hosts = [(f"Bad{k}.ORG",) for k in range(20_000) if k % 3 or k < 9] + [(None,), ("bad7.org",)]
    unwanted = spark.createDataFrame(hosts, "host string")
    found = {r.page_id: tuple(r)[1:] for r in url_filters.judge_urls(pages, unwanted).collect()}
    assert found[1] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert found[2] == ("example.net", "", None, "allow")
    assert found[3] == ("b.net", "/de", "net/", "block")
    assert found[4] == ("example.com", "/de/", "example.com/de/", "block")
    assert found[5][2:] == ("org/fr/", "allow") and found[6][2:] == (None, "allow")
    assert found[7] == found[8] == ("", "", None, "allow")
    assert found[9][3] == "block"
    assert all(found[100 + k][3] == ("block" if k % 3 else "allow") for k in range(3000))
    monkeypatch.setattr(url_filters, "LEVEL_BYTES", 1000)  # a long list takes several cascades
    dealt = [tuple(r) for r in url_filters.judge_urls(pages, unwanted).collect()]
    assert len(dealt) == len(rows) and {r[0]: r[1:] for r in dealt} == found
    assert url_filters.judge_urls(pages.limit(0), unwanted).count() == 0
    assert url_filters.judge_urls(pages, unwanted.limit(0)).where("rule IS NULL AND verdict = 'block'").count() == 0


def arc(version, content, url="http://a.org/a b"):
    """A made-up archive with one record."""
    extra = b"200 - - 0 x.arc " if version == 2 else b""
    names = " ".join(arc_conversion.ARC_FIELDS[str(version)]).encode()
    block = b"%d 0 Test\n%s\n" % (version, names)
    head = b"filedesc://x.arc 0.0.0.0 20200101 text/plain %d\n%s\n" % (len(block), block)
    return head + url.encode() + b" 192.0.2.1 20200229 text/html " + extra + b"%d\n%s\n" % (len(content), content)


@pytest.mark.parametrize("version", [1, 2])
def test_arc_headers(version):
    (record,) = arc_conversion.read_arc(arc(version, b"a\nb c\n"))
    assert record == ("http://a.org/a b", "192.0.2.1", "20200229", "text/html", b"a\nb c\n")
    with pytest.raises(ValueError):
        list(arc_conversion.read_arc(arc(version, b"abc")[:-3]))


def test_archives_round_trip(spark):
    http = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n"
    payloads = {5: b"", 3: b"", 9: b"x\r\n\r\nWARC/1.1\r\n\0\xff", 2: b"same" * 50_000, 8: b"same" * 50_000, 4: b"same"}
    rows = [(k, arc(1 + k % 2, http + p), "x") for k, p in payloads.items()] + [(1, None, "x")]
    archives = spark.createDataFrame(rows, "archive_id long, content binary, digest string")
    path = work_folder(spark, "warc")
    arc_conversion.convert_archives(archives, path)
    found = {r.archive_id: r for r in arc_conversion.read_archives(spark, path).collect()}
    assert found.keys() == payloads.keys()
    for k, p in payloads.items():
        first = min(j for j, q in payloads.items() if q == p)
        sha1 = base64.b32encode(hashlib.sha1(p).digest()).decode()
        kind = ("response", None) if first == k else ("revisit", first)
        r = found[k]
        assert (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.date) == (len(p), sha1, *kind, "2020-02-29T00:00:00Z")
    path = work_folder(spark, "warc")
    arc_conversion.convert_archives(archives.limit(0), path)
    assert arc_conversion.read_archives(spark, path).count() == 0


def test_archive_with_several_records(spark):
    """Made-up records: the same page twice, and again in another archive."""
    line = b"http://b.org/ 192.0.2.1 20200301 text/html 4\n"
    several = arc(1, b"once") + (line + b"same\n") * 2 + line + b"last\n"
    archives = spark.createDataFrame([(7, several), (8, arc(2, b"same")), (9, arc(1, b"")[: -len(b"http://a.org/a b 192.0.2.1 20200229 text/html 0\n\n")])], "archive_id int, content binary")
    path = work_folder(spark, "warc")
    arc_conversion.convert_archives(archives, path)
    found = arc_conversion.read_archives(spark, path).orderBy("archive_id", "position").collect()
    assert [(r.archive_id, r.position, r.url, r.record_type, r.refers_to, r.refers_to_position) for r in found] == [
        (7, 0, "http://a.org/a b", "response", None, None), (7, 1, "http://b.org/", "response", None, None),
        (7, 2, "http://b.org/", "revisit", 7, 1), (7, 3, "http://b.org/", "response", None, None), (8, 0, "http://a.org/a b", "revisit", 7, 1),
    ]


def test_compressed_and_damaged_archives(spark):
    """Made-up archives: compressed whole or by record, cut off, and with corrupted parts."""
    line = b"http://b.org/%d 192.0.2.1 20200301 text/html 4\n"
    records = [arc(1, b"zero") + b"\n"] + [line % k + b"pg%02d\n" % k for k in range(1, 5)]
    plain = b"".join(records)
    packed = [gzip.compress(r) for r in records]
    broken = bytearray(packed[2])
    broken[12:16] = b"\xff" * 4
    archives = {
        1: gzip.compress(plain), 2: b"".join(packed), 3: b"".join([*packed[:2], bytes(broken), *packed[3:]]), 4: b"".join(packed)[:-25],
        5: plain.replace(b"20200301 text/html 4\npg02", b"20201301 text/html 4\npg02"), 6: plain.replace(b"4\npg03", b"9999\npg03"), 7: b"no archive",
    }
    table = spark.createDataFrame([(k, bytes(v)) for k, v in archives.items()], "archive_id long, content binary")
    path = work_folder(spark, "warc")
    arc_conversion.convert_archives(table, path)
    found = {}
    for r in arc_conversion.read_archives(spark, path).where("url LIKE '%b.org%'").collect():
        found.setdefault(r.archive_id, set()).add(int(r.url[-1]))
    whole = {1, 2, 3, 4}
    assert found == {1: whole, 2: whole, 3: whole - {2}, 4: whole - {4}, 5: whole - {2}, 6: whole - {3}}
    damaged = {r.archive_id for r in arc_conversion.damaged_records(table).collect()}
    assert damaged == {3, 4, 5, 6, 7}


@pytest.fixture(scope="module")
def field():
    return html_extraction.train(labelled_pages(300))


def test_labels_of_pages_not_trained_on(field):
    right = total = 0
    for page in labelled_pages(200, seed=7):
        blocks = list(html_extraction.leaf_blocks(page))
        truth = html_extraction.true_labels(blocks)
        right += sum(a == b for a, b in zip(truth, field.label(blocks)))
        total += len(blocks)
    assert right / total > 0.96


def test_main_text(spark, field):
    page = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>
    <article><h1>A  title</h1><p>First &amp; <b>bold</b>&nbsp;text.<p>Second
    one, unclosed.<div class="comments"><p>I disagree, he said.</p></div></article><footer>&copy; 2020 Someone</footer>"""
    rows = [(1, page), (2, None), (3, ""), (4, "<!-- only -->"), (5, "<p>" + "Long words here. " * 50_000 + "</p>")]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    found = {r.page_id: r.text for r in pages.select("page_id", html_extraction.main_text(spark, "html", field).alias("text")).collect()}
    assert found[1] == "A title\nFirst & bold text.\nSecond one, unclosed."
    assert found[2] == found[3] == found[4] == ""
    assert found[5] == ("Long words here. " * 50_000).strip()


def text_of(page):
    return "\n".join(text for _, text, _ in html_extraction.leaf_blocks(page))


@pytest.mark.parametrize("page, text", [
    ('<p>one <svg class="icon"/> two</p><p>three</p>', "one two\nthree"),
    ("<p>a<svg><path d='x>y'/><text>no</text></svg>b</p>", "ab"),
    ("<p>a<object>b<p>c", "ab\nc"),
    ("<p>a < b <3 and a<b>c</b></p>", "a < b <3 and ac"),
    ('<p>one<a href="x>two</a><p>three</p>', "onetwo\nthree"),
    ("<p>one</p><script>if (a<b) {}", "one"),
    ("<p>one<!-- <p>no</p> --> two<!-- never ends <p>no", "one two"),
    ("<p>one <a href", "one <a href"),
])
def test_broken_markup(page, text):
    assert text_of(page) == text


@pytest.mark.parametrize("part", ["<a ", "<svg>", "<object ", "<b>", "<div>x", "<a b='", '<a "\'>', "<!-", "</x>", "<p ", "<!--", "< ", "<svg/><a '>\""])
def test_time_grows_with_the_page_alone(part):
    """A million characters of markup that nothing closes take seconds."""
    from time import process_time

    start = process_time()
    list(html_extraction.leaf_blocks("<p>start</p>" + part * (1_000_000 // len(part))))
    assert process_time() - start < 20


def test_sidebars_inside_an_article(field):
    """Made-up pages with a plain aside between paragraphs."""
    for page in (
        "<body><article><h1>Title here</h1><p>First words of the text.</p><aside>Read more of this.</aside><p>Last words, and more.</p></article></body>",
        "<body><main><p>First words of the text.</p><aside><h3>Related</h3><p>Other stories are here.</p></aside><p>Last words, and more.</p></main></body>",
    ):
        blocks = list(html_extraction.leaf_blocks(page))
        labels = field.label(blocks)
        assert [y for y, (tags, *_) in zip(labels, blocks) if "<aside>" in tags] == [0] * sum("<aside>" in b[0] for b in blocks)
        assert all(y for y, (tags, *_) in zip(labels, blocks) if "<aside>" not in tags)


def brute_labels(field, blocks):
    """The best of all labellings."""
    from itertools import product

    def worth(labels):
        steps = sum(field.steps[a][b] for a, b in zip(labels, labels[1:]))
        return steps + sum(field.score(*b) for b, y in zip(blocks, labels) if y)

    return list(max(product((0, 1), repeat=len(blocks)), key=worth))


def test_viterbi_finds_the_best_labels(field):
    for page in labelled_pages(40, seed=3):
        blocks = list(html_extraction.leaf_blocks(page))[:9]
        assert field.label(blocks)[1:] == brute_labels(field, blocks)[1:]
