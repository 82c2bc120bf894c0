"""Brute-force, row-by-row versions of the core rules, for comparison in tests.

They read the same Parquet files with pyarrow and apply the documented rules
in plain Python, one row at a time.
"""

from __future__ import annotations

import datetime as dt
import re

import pyarrow.parquet as pq

UTC8 = dt.timezone(dt.timedelta(hours=8))


def rows(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def compiled_rules(root: str):
    out = []
    for r in sorted(rows(root, "url_rules"), key=lambda r: r["rule_id"]):
        out.append((r["rule_id"], r["action"], re.compile(r["pattern"], re.ASCII)))
    return out


def url(row) -> str:
    return (row["host"] or "") + (row["uri"] or "")


def matches(s: str, rules):
    """(rule_id, action, token) for every rule found in s, in rule order."""
    out = []
    for rid, action, rx in rules:
        m = rx.search(s)
        if m:
            out.append((rid, action, m.group(1) or ""))
    return out


def last_hit(s, rules):
    ms = matches(s, rules)
    return ms[-1] if ms else None


def aliases(root: str, instruments: list[dict] | None = None):
    inst = [r for r in instruments or rows(root, "instruments") if r["code"] != "000001"]
    best = {}

    def put(kind, alias, code):
        if alias is None or alias == "" or alias == "0":
            return
        k = (kind, alias)
        if k not in best or code > best[k]:
            best[k] = code
    for r in inst:
        put("code", r["code"], r["code"])
        put("encoded", r["name_encoded"], r["code"])
        put("short", (r["short_spelling"] or "").strip().upper() or None, r["code"])
        put("long", (r["long_name"] or "").strip().upper() or None, r["code"])
    return best


def resolve(token: str, al) -> str | None:
    if re.fullmatch(r"[0-9]{6}", token):
        return al.get(("code", token))
    if re.match(r"[A-Za-z0-9_*]*%", token):
        return al.get(("encoded", token))
    if re.fullmatch(r"[A-Za-z*]+", token):
        up = token.upper()
        return al.get(("short", up)) or al.get(("long", up))
    return None


def minute_heat(root: str) -> dict:
    rules = compiled_rules(root)
    al = aliases(root)
    out: dict = {}
    for c in rows(root, "click_log"):
        h = last_hit(url(c), rules)
        if h is None or h[2] == "":
            continue
        code = resolve(h[2], al)
        if code is None:
            continue
        minute = c["ts"].replace(second=0, microsecond=0)
        k = (h[1], code, minute)
        out[k] = out.get(k, 0) + 1
    return out


def listed_codes(root: str) -> set[str]:
    return {r["code"] for r in rows(root, "instruments") if r["code"] != "000001"}


def fuzzy(root: str) -> dict:
    """(ad, ts, token, rule_id, action, code) -> occurrences, by the older fuzzy lookup."""
    inst = [r for r in rows(root, "instruments") if r["code"] != "000001"]
    codes = {r["code"] for r in inst}
    out: dict = {}
    for h in rows(root, "scored_hits"):
        rid, t = h["rule_id"], h["token"]
        if rid is None or t is None:
            continue
        if 1 <= rid <= 42:
            action = "search"
        elif 43 <= rid <= 91:
            action = "visit"
        else:
            continue
        found = []
        if action == "visit":
            if t in codes:
                found = [t]
        elif len(t) >= 4:
            c0 = t[0]
            if "0" <= c0 <= "9":
                if len(t) >= 6:
                    found = [r["code"] for r in inst if t in r["code"]]
            elif c0 == "%":
                if t.count("%") >= 8:
                    found = [r["code"] for r in inst if r["name_encoded"] and t.upper() in r["name_encoded"]]
            elif c0.isascii() and c0.isalpha():
                found = [r["code"] for r in inst
                         if r["short_spelling"] and t.lower() in r["short_spelling"].strip().lower()]
        for code in found:
            k = (h["ad"], h["ts"], t, rid, action, code)
            out[k] = out.get(k, 0) + 1
    return out


QUOTED_CODE = re.compile(r'"([0-9]{6})(?=")')
USER_ID = re.compile(r"\['userid'\]\s*=\s*'([0-9]+)'")


def follow_heat(root: str) -> dict:
    listed = listed_codes(root)
    out: dict = {}
    for p in rows(root, "page_snapshots"):
        hour = p["ts"].replace(minute=0, second=0, microsecond=0)
        for code in QUOTED_CODE.findall(p["content"] or ""):
            if code in listed:
                out[(code, hour)] = out.get((code, hour), 0) + 1
    return out


def relay_validation(root: str) -> dict:
    out = {}
    lo = dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)
    hi = dt.datetime(2101, 1, 1, tzinfo=dt.timezone.utc)
    for r in rows(root, "relay_lines"):
        parts = r["line"].split("\t")
        reason, ts = None, None
        if len(parts) != 12:
            reason = "field_count"
        else:
            f = parts[1]
            if not re.fullmatch(r"[0-9]+", f) or int(f) > 2**63 - 1:
                reason = "bad_ts"
            else:
                t = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=int(f))
                if t < lo or t >= hi:
                    reason = "bad_ts"
                else:
                    ts = t
        out[r["offset"]] = (len(parts), reason is None, reason, ts)
    return out


def sequence_audit(root: str) -> dict:
    by_part: dict = {}
    for r in rows(root, "relay_lines"):
        by_part.setdefault(r["partition"], set()).add(r["offset"])
    out = {}
    for p, offs in by_part.items():
        s = sorted(offs)
        span = s[-1] - s[0] + 1
        gap = max([b - a - 1 for a, b in zip(s, s[1:])] or [0])
        out[p] = (len(s), span, span - len(s), gap, gap > 20)
    return out


def rule_coverage(root: str) -> dict:
    rules = compiled_rules(root)
    counts = {rid: [0, 0] for rid, _, _ in rules}
    for c in rows(root, "click_log"):
        ms = matches(url(c), rules)
        for rid, _, _ in ms:
            counts[rid][0] += 1
            if len(ms) > 1:
                counts[rid][1] += 1
    return {k: tuple(v) for k, v in counts.items()}


def news_tokens(root: str) -> dict:
    """(url, field, pos) -> term, by the documented cleaning and tokenising rules."""
    stops = {r["name"].strip() for r in rows(root, "entity_dict") if r["kind"] == "stop"}
    markers = ("/*正文内嵌内容*/", "container", "title : {", "var ", "宋体")
    out = {}
    for a in rows(root, "news_articles"):
        raw = a["content"] or b""
        try:
            text = raw.decode("utf-8")
        except UnicodeDecodeError:
            text = raw.decode("gbk", errors="replace")
        body = re.sub(r"&[a-zA-Z]{1,10}", "", text)
        body = re.sub(r"<[^>]*>", "", body)
        body = re.sub(r"[\r\n\t]", "", body)
        if body == "" or any(m in body for m in markers):
            continue
        if "http" in a["title"] or "http" in body:
            continue
        for field, s in (("title", a["title"]), ("body", body)):
            s = re.sub(r"\[.*\]", "", s, flags=re.S)
            for i, tok in enumerate(s.split(), start=1):
                if tok not in stops:
                    out[(a["url"], field, i)] = tok
    return out


def silence_alerts(root: str, every: int = 12) -> set:
    mins = sorted({r["arrival"].replace(second=0, microsecond=0) for r in rows(root, "click_log")})
    busy = set(mins)
    out = set()
    t, run_start, n = mins[0], None, 0
    step = dt.timedelta(minutes=1)
    while t <= mins[-1]:
        if t in busy:
            run_start, n = None, 0
        else:
            if run_start is None:
                run_start = t
            n += 1
            if (n - 1) % every == 0:
                out.add((t, run_start, n))
        t += step
    return out


def feed_gaps(root: str) -> set:
    slots = sorted({int(r["arrival"].timestamp()) // 5 * 5 for r in rows(root, "relay_lines")})
    busy = set(slots)
    out, run = set(), None
    for s in range(slots[0], slots[-1] + 1, 5):
        if s in busy:
            run = None
        else:
            run = run if run is not None else s
            out.add((s, run))
    return out


def events(root: str) -> list[dict]:
    """Resolved clicks (last rule, non-empty token) with their click fields."""
    rules = compiled_rules(root)
    al = aliases(root)
    out = []
    for c in rows(root, "click_log"):
        h = last_hit(url(c), rules)
        if h is None or h[2] == "":
            continue
        code = resolve(h[2], al)
        if code is not None:
            out.append(dict(c, action=h[1], code=code, rule_id=h[0], token=h[2]))
    return out


def first_hits(root: str) -> list[tuple]:
    rules = compiled_rules(root)
    out = []
    for c in rows(root, "click_log"):
        ms = matches(url(c), rules)
        if ms:
            rid, action, tok = ms[0]
            out.append((c["ad"], c["ts"], c["host"], c["uri"], rid, tok, action))
    return out


def norm_host(h: str) -> str:
    for n in ("www.", "https://", "http://"):
        h = h.replace(n, "")
    return h


def allowed_set(root: str) -> set:
    out = set()
    for r in rows(root, "allowed_hosts"):
        h = norm_host(r["host"].lstrip("﻿").strip().lstrip("﻿").strip())
        if h:
            out.add(h)
    return out


def category(host: str | None):
    h = (host or "").lower()
    for cat, frag in (("car", "autohome"), ("gov", "gov"), ("weibo", "weibo")):
        if frag in h:
            return cat
    bare = re.sub(r"^[a-z][a-z0-9+.-]*://", "", h)
    bare = re.sub(r"^www\.", "", bare)
    bare = bare.replace(".com", "").replace(".cn", "")
    return "takeout" if bare == "takeout.fooddash.example" else None


def page_follows(root: str):
    """(snapshot, ts, user_id, pos, code) for every quoted code occurrence."""
    out = []
    for p in rows(root, "page_snapshots"):
        content = p["content"] or ""
        m = USER_ID.search(content)
        uid = m.group(1) if m else None
        for i, code in enumerate(QUOTED_CODE.findall(content), start=1):
            out.append((p["snapshot"], p["ts"], uid, i, code))
    return out


def clean_bodies(root: str) -> dict[str, str]:
    """Bodies without entities, tags, line breaks and tabs, one character at a time."""
    out = {}
    for a in rows(root, "news_articles"):
        raw = a["content"] or b""
        try:
            text = raw.decode("utf-8")
        except UnicodeDecodeError:
            text = raw.decode("gbk", errors="replace")
        kept, at = [], 0
        while at < len(text):  # entities first: what is left of them may close a tag
            end = text.find(";", at, at + 12) if text[at] == "&" else -1
            if end > at + 1 and text[at + 1:end].isascii() and text[at + 1:end].isalpha():
                at = end + 1
                continue
            kept.append(text[at])
            at += 1
        text, kept = "".join(kept), []
        while "<" in text and ">" in text[text.index("<"):]:
            before, _, rest = text.partition("<")
            kept.append(before)
            text = rest.partition(">")[2]
        body = "".join(c for c in "".join(kept) + text if c not in "\r\n\t")
        if body and not any(m in body for m in News.MARKERS):
            out[a["url"]] = body
    return out


class News:
    """The hot-word rules in plain Python over a list of article rows."""

    MARKERS = ("/*正文内嵌内容*/", "container", "title : {", "var ", "宋体")

    def __init__(self, root: str, articles: list[dict] | None = None):
        self.root = root
        arts = rows(root, "news_articles") if articles is None else articles
        self.stops = {r["name"].strip() for r in rows(root, "entity_dict") if r["kind"] == "stop"}
        self.cleaned = {}
        for a in arts:
            raw = a["content"] or b""
            try:
                text = raw.decode("utf-8")
            except UnicodeDecodeError:
                text = raw.decode("gbk", errors="replace")
            body = re.sub(r"[\r\n\t]", "", re.sub(r"<[^>]*>", "", re.sub(r"&[a-zA-Z]{1,10}", "", text)))
            if body and not any(m in body for m in self.MARKERS):
                self.cleaned[a["url"]] = (a, body)
        self.tok = {}
        for url, (a, body) in self.cleaned.items():
            if "http" in a["title"] or "http" in body:
                continue
            fields = {}
            for field, s in (("title", a["title"]), ("body", body)):
                s = re.sub(r"\[.*\]", "", s, flags=re.S)
                fields[field] = [(i, t) for i, t in enumerate(s.split(), start=1) if t not in self.stops]
            self.tok[url] = fields
        n = len(self.tok)
        df: dict = {}
        for fields in self.tok.values():
            for t in {t for f in fields.values() for _, t in f}:
                df[t] = df.get(t, 0) + 1
        import math
        self.idf = {t: math.log(n / d) for t, d in df.items()}

    def phrases(self):
        out = {}
        for url, (a, _) in self.cleaned.items():
            title, start = a["title"], 0
            for pos in (1, 2):
                i = title.find("“", start)
                if i < 0:
                    break
                j = title.find("”", i + 1)
                if j < 0:
                    break
                w = title[i + 1:j]
                if 2 <= len(w) <= 8:
                    out[(url, pos)] = w
                start = j + 1
        return out

    def keywords(self):
        out = {}
        for url, fields in self.tok.items():
            cand = [t for _, t in fields["title"] if len(t) >= 2 and not re.search(r"\d", t)]
            if len(cand) < 2:
                continue
            s = sorted(cand, key=lambda t: self.idf[t])
            out[(url, 1)] = s[-1]
            out[(url, 2)] = s[-2]
        return out

    def entities(self):
        ents = {}
        for r in rows(self.root, "news_tags"):
            cols = (r["stocks"], r["industries"], r["sections"])
            if any(c is None or c.strip() == "" for c in cols):
                continue
            for kind, c in zip(("stock", "industry", "section"), cols):
                for e in c.split(","):
                    if e.strip():
                        ents.setdefault(r["url"], set()).add((kind, e.strip()))
        return ents

    def entity_counts(self):
        words = list(self.keywords().items()) + list(self.phrases().items())
        ents = self.entities()
        out: dict = {}
        for (url, _), w in words:
            for kind, e in ents.get(url, ()):
                out[(kind, e, w)] = out.get((kind, e, w), 0) + 1
        return out

    def ranks(self, top=100):
        counts = self.entity_counts()
        by = {}
        for (k, e, w), n in counts.items():
            by.setdefault((k, e), []).append((w, n))
        out = {}
        for (k, e), items in by.items():
            for w, n in items:
                r = 1 + sum(1 for _, n2 in items if n2 > n)
                if r <= top:
                    out[(k, e, w)] = (n, r)
        return out


def hot_word_shift(root: str, split: dt.datetime, top=5):
    cur = News(root).ranks()
    prev = News(root, [a for a in rows(root, "news_articles") if a["ts"] < split]).ranks()
    size = {}
    for (k, e, w) in prev:
        size[(k, e)] = size.get((k, e), 0) + 1
    scored = {}
    for (k, e, w), (n, r) in cur.items():
        if (k, e) not in size:
            s = -r
        else:
            s = prev.get((k, e, w), (None, size[(k, e)] + 1))[1] - r
        scored.setdefault((k, e), []).append((w, s, n))
    out = {}
    for (k, e), items in scored.items():
        for i, (w, s, n) in enumerate(sorted(items, key=lambda x: (-x[1], x[0]))[:top], start=1):
            out[(k, e, i)] = (w, s, n)
    return out
