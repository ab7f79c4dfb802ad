"""A plain-Python model of the feed rules, row by row, used as a brute-force check.

It parses every body with ``json.loads`` (rejecting repeated keys), walks each
crawl's pages in order and applies the validation, fingerprint and unnesting
rules one record at a time.  Slow, obvious and independent of Spark.
"""

import hashlib
import json
from collections import defaultdict

class _Dup(Exception):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup()
    return dict(pairs)


def parse_object(body):
    if body is None:
        return None
    try:
        v = json.loads(body, object_pairs_hook=_no_dups)
    except (ValueError, _Dup):
        return None
    return v if isinstance(v, dict) else None


def strip(s):
    # Python's own white-space set is the one the stripping rule names.
    return s.strip()


def _str(v):
    return v if isinstance(v, str) else None


def _dig(d, *path):
    for p in path:
        if not isinstance(d, dict) or p not in d:
            return None
        d = d[p]
    return d


def term_records(pages):
    """pages: iterable of dicts with crawl_id, ontology, page, status, fetched_at, body."""
    by_crawl = defaultdict(lambda: defaultdict(list))
    ontology = {}
    for r in pages:
        by_crawl[r["crawl_id"]][r["page"]].append(r)
        o = r["ontology"]
        c = r["crawl_id"]
        ontology[c] = o if c not in ontology or (o is not None and o < ontology[c]) else ontology[c]
    records, outcomes = [], {}
    for crawl, pmap in by_crawl.items():
        p = 0
        end_reason = None
        feed_pages = 0
        n_rec = 0
        while True:
            if p not in pmap:
                end_reason = "missing"
                break
            ok = sorted([r for r in pmap[p] if r["status"] == 200], key=lambda r: r["fetched_at"])
            if not ok:
                end_reason = "failed"
                break
            doc = parse_object(ok[0]["body"])
            if doc is None:
                end_reason = "bad_body"
                break
            terms = _dig(doc, "_embedded", "terms")
            if not isinstance(terms, list) or not terms:
                end_reason = "empty"
                break
            for pos, t in enumerate(terms):
                if isinstance(t, dict):
                    records.append(dict(crawl_id=crawl, ontology=ontology[crawl], page=p, pos=pos, term=t,
                                        obo_id=_str(t.get("obo_id")), iri=_str(t.get("iri")),
                                        label=_str(t.get("label"))))
                    n_rec += 1
            feed_pages += 1
            num = _dig(doc, "page", "number")
            tot = _dig(doc, "page", "totalPages")
            if (isinstance(num, int) and isinstance(tot, int) and not isinstance(num, bool)
                    and tot > 0 and num >= tot - 1):
                end_reason = "last_page"
                p += 1
                break
            p += 1
        attempts = {}
        for pg, rows in pmap.items():
            for r in rows:
                attempts[(pg, r["fetched_at"])] = r["status"]
        failed_pages = {pg for (pg, _), s in attempts.items() if s != 200}
        ok_pages = {pg for (pg, _), s in attempts.items() if s == 200}
        outcomes[crawl] = dict(
            crawl_id=crawl, ontology=ontology[crawl], attempts=len(attempts),
            failed_attempts=sum(1 for s in attempts.values() if s != 200),
            pages_landed=len(pmap), retried_pages=len(failed_pages & ok_pages),
            feed_pages=feed_pages, records=n_rec,
            end_page=None if end_reason == "last_page" else p, end_reason=end_reason)
    return records, outcomes


def description(t):
    d = t.get("description")
    if not isinstance(d, list) or not d or not isinstance(d[0], str):
        return None
    s = strip(d[0])
    return None if s == "" and d[0] != "" else s


def validate(records):
    valid, rejected = [], []
    for r in records:
        tid, iri, label = (strip(r[k] or "") for k in ("obo_id", "iri", "label"))
        reason = ("missing_term_id" if not tid else "missing_iri" if not iri
                  else "missing_label" if not label else None)
        if reason:
            rejected.append(dict(r, reason=reason))
        else:
            valid.append(dict(r, term_id=tid, iri=iri, label=label, description=description(r["term"])))
    return valid, rejected


def synonyms_raw(t):
    s = t.get("synonyms")
    return [x for x in s if isinstance(x, str)] if isinstance(s, list) else []


def fingerprint(v):
    syn = sorted(x for x in synonyms_raw(v["term"]) if x != "")
    text = f"{v['label']}|{v['description'] or ''}|{','.join(syn)}|"
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def links(t):
    p = _dig(t, "_links", "parents")
    if isinstance(p, dict):
        out = [p.get("href")]
    elif isinstance(p, list):
        out = [e.get("href") for e in p if isinstance(e, dict)]
    elif isinstance(p, str):
        out = [p]
    else:
        out = []
    return [u for u in out if isinstance(u, str) and u != ""]


def mesh_raw(t):
    out = []
    x = t.get("obo_xref")
    if isinstance(x, list):
        for e in x:
            if isinstance(e, dict):
                db, i = e.get("database"), e.get("id")
                if isinstance(db, str) and ("MSH" in db.upper() or "MESH" in db.upper()) \
                        and isinstance(i, str) and i != "":
                    out.append(i)
    a = _dig(t, "annotation", "database_cross_reference")
    if isinstance(a, list):
        for s in a:
            if isinstance(s, str) and s.startswith("MSH:"):
                m = s[4:]
                if m and m not in out:
                    out.append(m)
    return out


def key(r):
    return (r["crawl_id"], r["page"], r["pos"])


def derived(valid):
    latest, n = {}, defaultdict(int)
    syn = set()
    link_last = {}
    xr_last = {}
    for v in sorted(valid, key=key):
        tid = v["term_id"]
        latest[tid] = v
        n[tid] += 1
        for s in synonyms_raw(v["term"]):
            s2 = strip(s)
            if s2:
                syn.add((tid, s2))
        ls = links(v["term"])
        if ls:
            link_last[v["iri"]] = (tid, ls[0])
        m = mesh_raw(v["term"])
        if m:
            xr_last[tid] = m
    xrefs = {(tid, strip(m)) for tid, ms in xr_last.items() for m in ms if strip(m)}
    return latest, n, syn, link_last, xrefs


def canonical(ref):
    if "?iri=" in ref:
        rest = ref.split("?iri=", 1)[1]
        return rest.split("?iri=")[0].split("&")[0]
    if "/terms/" in ref:
        return ref.split("/terms/")[1].replace("%3A", ":").replace("%2F", "/")
    return ref


def parent_iris(responses):
    latest = {}
    for r in responses:
        u = r["url"]
        if u not in latest or r["fetched_at"] > latest[u]["fetched_at"]:
            latest[u] = r
    out = set()
    for u, r in latest.items():
        if r["status"] != 200:
            continue
        doc = parse_object(r["body"])
        if doc is None:
            continue
        ts = _dig(doc, "_embedded", "terms")
        if not isinstance(ts, list):
            continue
        for t in ts:
            if isinstance(t, dict) and isinstance(t.get("iri"), str) and t["iri"] != "":
                out.add((u, t["iri"], canonical(t["iri"])))
    return out
