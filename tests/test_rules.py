"""Rule matching on small made-up rules and clicks, through both expression forms."""

import re

import pytest

from tickerpulse.functions import rules as R
from tickerpulse.operators import extract

RULES = [
    R.Rule(1, "search", r"s\.example.*q=(((?!&p).)*)"),
    R.Rule(2, "search", r"s\.example/it's\?w=(.*)"),  # holds a quote: Column form
    R.Rule(3, "visit", r"example.*(\d{6})\.html"),
    R.Rule(4, "visit", r"v\.example/(\d*)/"),
]
CLICKS = [
    ("s.example", "/find?q=600000&p=1"),
    ("s.example", "/it's?w=abc"),
    ("s.example", "/x/600001.html?q=zz"),
    ("v.example", "//"),                     # rule 4 matches with an empty token
    ("v.example", "/600002/x.html"),        # rules 3 and 4
    (None, None),
    ("other.host", "/nothing"),
]


def brute(rules, how):
    out = []
    for host, uri in CLICKS:
        s = (host or "") + (uri or "")
        ms = [(r.rule_id, r.action, (re.search(r.pattern, s, re.ASCII).group(1) or ""))
              for r in rules if re.search(r.pattern, s, re.ASCII)]
        if ms:
            rid, action, tok = ms[-1] if how == "last" else ms[0]
            out.append((host, uri, rid, tok, action, len(ms)))
    return out


@pytest.mark.parametrize("rules", [RULES, [r for r in RULES if "'" not in r.pattern]], ids=["column", "sql"])
@pytest.mark.parametrize("escaped", ["false", "true"])
def test_matching_forms_agree_with_python(spark, rules, escaped):
    spark.conf.set("spark.sql.parser.escapedStringLiterals", escaped)
    try:
        df = spark.createDataFrame(CLICKS, "host string, uri string")
        for how in ("last", "first"):
            got = sorted((r.host, r.uri, r.rule_id, r.token, r.action)
                         for r in extract.match_first(df, rules).collect()) if how == "first" else sorted(
                (r.host, r.uri, r.m.rule_id, r.m.token, r.m.action) for r in R.with_match(df, rules, "last").collect())
            want = sorted(x[:5] for x in brute(rules, how))
            assert got == want
        anyrows = sorted((r.host, r.uri) for r in R.where_any_match(df, rules).collect())
        assert anyrows == sorted((x[0], x[1]) for x in brute(rules, "last"))
        ids = {(r.host, r.uri): len(r.ids) for r in R.with_all_matches(df, rules).collect()}
        for x in brute(rules, "last"):
            assert ids[(x[0], x[1])] == x[5]
    finally:
        spark.conf.set("spark.sql.parser.escapedStringLiterals", "false")


def test_extract_hits_drops_empty_and_long_tokens(spark):
    df = spark.createDataFrame(CLICKS + [("s.example", "/f?q=" + "9" * 6001)], "host string, uri string")
    toks = {(r.uri, r.token) for r in extract.extract_hits(df, RULES).collect()}
    assert ("//", "") not in toks and all(len(t) <= 6000 for _, t in toks)
    assert ("/600002/x.html", "600002") in toks


def test_fixed_texts_stand_in_every_match():
    cases = {  # pattern: its fixed texts, and strings that it matches
        r"api.site\.example.*q=(\d{6})": ({"api", "site.example", "q="}, ["api_site.example/q=600000"]),
        r"ab?c+d*e{0,2}f{1}g": ({"a", "c", "g"}, ["acfg", "abccddfg"]),
        r"x(yz|w)?[)(\]a]v\)": ({"x", "v)"}, ["x(v)", "xyz]v)", "xav)"]),
        r"s([^&)]*)&t": ({"s", "&t"}, ["sabc&t"]),
        r"one|two": (set(), ["one", "two"]),
        r"(?i)Case": (set(), ["case"]),
        r"\Qa.b\E": (set(), []),
        r"p\?q\w/": ({"p?q", "/"}, ["p?q1/"]),
        r"": (set(), ["anything"]),
    }
    for pattern, (want, strings) in cases.items():
        assert R.fixed_texts(pattern) == want, pattern
        for s in strings:
            assert re.search(pattern, s) and all(t in s for t in want)


def test_fixed_texts_of_the_url_rules(sf):
    import brute
    rules = [R.Rule(i, a, p.pattern) for i, a, p in brute.compiled_rules(sf)]
    texts = R.tell_tales(rules)
    assert all(texts) and texts.count("example") <= 1
    for url in {brute.url(r) for r in brute.rows(sf, "click_log")}:
        assert all(text in url for r, text in zip(rules, texts) if re.search(r.pattern, url, re.ASCII))
