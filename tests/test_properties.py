"""Random small corpora against a brute-force framing, index and scan written in Python.

Lines are drawn from made-up headers, entries and junk with padding, carriage returns
and case variants; the Spark operators must agree with the direct implementation, for
several block sizes of the header attribution.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linkscope.operators import corpus, index, search
from support import lines_df

WS = " \t\r　"
LINES = st.one_of(
    st.builds(lambda u, p: p + "URL\t" + u + p, st.sampled_from(["u1", "u2", "u3"]),
              st.sampled_from(["", " ", "\t", "\r"])),
    st.builds(lambda tag, term, extra: f"{tag}\t{term}{extra}",
              st.sampled_from(["TOKEN", "MENTION", "note", "Mention", "123"]),
              st.sampled_from(["ab", "AB", "Ab", "a b", "", "ß", "ẞ", "ss", "İx", "ix"]),
              st.sampled_from(["", "\t7", "\r", " "])),
    st.sampled_from(["", " ", "junk", "TOKEN", "URL", "\r"]),
)
SHARDS = st.dictionaries(st.integers(0, 2), st.lists(LINES, max_size=14), min_size=1, max_size=3)


def fold(s: str) -> str:
    # simple case folding of the characters the strategy can produce
    table = {"ẞ": "ß", "İ": "i", "ı": "i"}
    return "".join(table.get(c, c.upper().lower() if len(c.upper()) == 1 else c) for c in s)


def frame(shards):
    """(shard, line_no) -> (doc_id, url, tag, term) for entries, plus the headers."""
    entries, headers = {}, {}
    for shard, lines in shards.items():
        doc, url = -1, None
        for no, raw in enumerate(lines):
            s = raw.strip()
            if not s:
                continue
            f = s.split("\t")
            if len(f) < 2:
                continue
            if f[0] == "URL":
                doc, url = doc + 1, f[1]
                headers[(shard, doc)] = url
            else:
                entries[(shard, no)] = (doc if doc >= 0 else None, url, f[0], f[1])
    return entries, headers


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(SHARDS, st.sampled_from([1, 2, 5, 1 << 18]))
def test_operators_match_brute_force(spark, shards, block):
    lines = lines_df(spark, shards)
    entries, headers = frame(shards)

    got = {(r.shard, r.line_no): (r.doc_id, r.url, r.tag, r.term)
           for r in corpus.attribute_lines(lines, block).collect()}
    assert got == entries
    got_headers = {(r.shard, r.doc_id): r.url for r in corpus.number_documents(lines, block).collect()}
    assert got_headers == headers

    records = {(r.shard, r.doc_id): [(e.tag, e.term) for e in r.entries]
               for r in corpus.read_corpus(lines, block).collect()}
    grouped = {}
    for (shard, no), (doc, _, tag, term) in sorted(got.items()):
        grouped.setdefault((shard, doc), []).append((tag, term))
    assert {k: v for k, v in records.items() if v} == grouped
    assert set(records) >= {(s, d) for (s, d) in headers}

    postings = {}
    for (shard, _), (doc, _, _, term) in entries.items():
        if doc is not None:
            postings[(shard, term, doc)] = postings.get((shard, term, doc), 0) + 1
    got_postings = {(r.shard, r.term, r.doc_id): r.tf for r in index.build_postings(lines, block).collect()}
    assert got_postings == postings

    for keyword in ["ab", "SS", "ß", "ix"]:
        expected = sorted(((url,) for (_, url, tag, term) in entries.values()
                           if tag.upper() == tag and fold(term) == fold(keyword)),
                          key=lambda r: (r[0] is not None, r[0] or ""))
        got_urls = [tuple(r) for r in search.keyword_search(lines, keyword, block).collect()]
        assert got_urls == expected
        counts = search.keyword_count(lines, keyword).collect()
        assert sum(r.n for r in counts) == len(expected)
