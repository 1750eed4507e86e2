"""Reports checked against brute-force Python versions on small tables."""

import itertools

import pytest
from pyspark.sql import functions as F

from custodian.plans import jobs


def _rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


@pytest.fixture(scope="module", params=["small", "odd"])
def root(request, small_root, odd_root):
    return small_root if request.param == "small" else odd_root


def test_name_typo_pairs_brute_force(spark, root):
    crm = _rows(jobs.std_crm_contacts(spark, root))
    want = set()
    for part, col in (("first", "first_name"), ("last", "last_name")):
        vals = sorted({r[col] for r in crm if r[col]}, key=lambda s: s.encode())
        for a, b in itertools.combinations(vals, 2):
            a, b = sorted((a, b), key=lambda s: s.encode())
            d = _lev(a, b)
            if 1 <= d <= 2:
                want.add((part, a, b, d))
    got = {(r["name_part"], r["name_a"], r["name_b"], r["distance"])
           for r in _rows(jobs.name_typo_pairs(spark, root))}
    assert got == want


def _shingles(s):
    return {s[i:i + 3] for i in range(len(s) - 2)}


def test_fuzzy_duplicates_brute_force(spark, root):
    import re
    latest = jobs.latest_contact_version(spark, root)
    from custodian.operators.quality import valid_rows
    rows = _rows(valid_rows(latest, "crm"))
    prof = {}
    for r in rows:
        text = f"{r['first_name'] or ''} {r['last_name'] or ''}|{r['address'] or ''}|{r['postal_code'] or ''}"
        prof[r["contact_id"]] = (r["account_id"], _shingles(re.sub(r"\s+", " ", text.lower()).strip()))
    want = {}
    for a, b in itertools.combinations(sorted(prof), 2):
        (ga, sa), (gb, sb) = prof[a], prof[b]
        if ga == gb or not sa or not sb:
            continue
        j = len(sa & sb) / len(sa | sb)
        if j >= 0.8:
            want[(a, b)] = j
    got = {(r["contact_id_a"], r["contact_id_b"]): r["similarity"]
           for r in _rows(jobs.fuzzy_duplicate_candidates(spark, root))}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-9 for k in got)


def _invoice_key(r):
    """Preference tuple with NULL lowest and strings compared as bytes."""
    return tuple((v is not None, v.encode() if isinstance(v, str) else v)
                 for v in (r["invoice_date"], r["amount"], r["status"], r["currency"],
                           r["address"], r["email"], r["phone"]))


def test_invoice_dedup_brute_force(spark, root):
    valid = _rows(jobs.billing_valid_invoices(spark, root))
    got = {r["invoice_id"]: r for r in _rows(jobs.invoice_dedup(spark, root))}
    groups = {}
    for r in valid:
        if r["invoice_id"] is not None:
            groups.setdefault(r["invoice_id"], []).append(r)
    assert set(got) == set(groups)
    for inv, rs in groups.items():
        assert got[inv]["copies"] == len(rs)
        best = max(rs, key=_invoice_key)
        assert _invoice_key(best) == _invoice_key(got[inv])


def test_merge_roots_brute_force(spark, root):
    import re
    tickets = {}
    for r in _rows(jobs.support_valid_tickets(spark, root)):
        cur = tickets.get(r["ticket_id"])
        k = (r["created_at"] is not None, r["created_at"], r["ticket_text"] or "")
        if cur is None or k > cur[0]:
            tickets[r["ticket_id"]] = (k, r)
    ptr = {}
    for t, (_, r) in tickets.items():
        m = re.fullmatch(r"merged-into:([0-9]+)", r["merge_ref"] or "")
        ptr[t] = f"{r['account_id']}-{m.group(1)}" if m else None
    want = {}
    for t in ptr:
        seen, cur, hops = [t], t, 0
        while True:
            nxt = ptr[cur]
            if nxt is None:
                want[t] = (cur, "root" if hops == 0 else "resolved", hops)
                break
            if nxt not in ptr:
                want[t] = (cur, "dangling", hops)
                break
            if nxt in seen:
                cyc = seen[seen.index(nxt):]
                want[t] = (min(cyc, key=str.encode), "cycle", None)
                break
            seen.append(nxt)
            cur, hops = nxt, hops + 1
    got = {r["ticket_id"]: (r["root_ticket_id"], r["status"], r["hops"])
           for r in _rows(jobs.support_merge_roots(spark, root))}
    assert got == want


def test_identity_clusters_brute_force(spark, root):
    nodes = _rows(jobs._identity_nodes(spark, root))
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    holders = {}
    for n in nodes:
        find(n["node"])
        for kind, v in (("a", n["account_id"]), ("e", n["email"]), ("p", n["digits"])):
            if v is not None:
                holders.setdefault((kind, v), set()).add(n["node"])
    for (kind, _), members in holders.items():
        if kind != "a" and len(members) > 100:
            continue
        first, *rest = sorted(members)
        for m in rest:
            ra, rb = find(first), find(m)
            if ra != rb:
                parent[ra] = rb
    comps = {}
    for n in parent:
        comps.setdefault(find(n), set()).add(n)
    want = {}
    for members in comps.values():
        cid = min(members, key=str.encode)
        for m in members:
            want[m] = (cid, len(members))
    got = {r["node"]: (r["cluster_id"], r["cluster_size"]) for r in _rows(jobs.identity_clusters(spark, root))}
    assert got == want


def test_approx_queries_within_bounds(spark, root):
    emails = {}
    for feed, fn, col in (("crm", jobs.std_crm_contacts, "email"), ("marketing", jobs.std_marketing, "email"),
                          ("billing", jobs.std_billing, "email"), ("support", jobs.std_support, "requester_email")):
        emails[feed] = [r[col] for r in fn(spark, root).select(col).collect() if r[col] is not None]
    got = {r["feed"]: r for r in _rows(jobs.approx_distinct_emails(spark, root))}
    for feed, vals in emails.items():
        exact = len({v.lower().strip() for v in vals})
        assert got[feed]["rows"] == len(vals)
        assert abs(got[feed]["approx_emails"] - exact) <= 0.05 * exact
    counts = {}
    for vals in emails.values():
        for v in vals:
            v = v.lower().strip()
            if "@" in v:
                counts[v.rsplit("@", 1)[1]] = counts.get(v.rsplit("@", 1)[1], 0) + 1
    n = sum(counts.values())
    tenth = sorted(counts.values(), reverse=True)[:10][-1]
    top = _rows(jobs.approx_top_email_domains(spark, root))
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    for r in top:
        assert abs(r["approx_rows"] - counts[r["domain"]]) <= 0.01 * n
        assert counts[r["domain"]] >= tenth - 0.02 * n


def test_quantiles_within_rank_error(spark, root):
    inv = [r for r in _rows(jobs.invoice_dedup(spark, root)) if r["currency"] and r["amount"] is not None]
    by = {}
    for r in inv:
        by.setdefault(r["currency"], []).append(float(r["amount"]))
    for r in _rows(jobs.approx_invoice_amount_quantiles(spark, root)):
        vals = by[r["currency"]]
        n = len(vals)
        assert r["invoices"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert sum(x <= v for x in vals) >= (q - 0.01) * n
            assert sum(x < v for x in vals) <= (q + 0.01) * n


def test_scd2_laws(spark, root):
    hist = _rows(jobs.contact_history_scd2(spark, root))
    by = {}
    for r in hist:
        by.setdefault(r["contact_id"], []).append(r)
    for rs in by.values():
        rs.sort(key=lambda r: r["valid_from"])
        assert sum(r["is_current"] for r in rs) == 1 and rs[-1]["is_current"]
        for a, b in zip(rs, rs[1:]):
            assert a["valid_to"] == b["valid_from"]
            attrs = ("account_id", "email", "phone", "first_name", "last_name", "address", "city",
                     "postal_code", "country_code")
            assert any(a[c] != b[c] for c in attrs)


def test_snapshot_diff_consistent_with_states(spark, root):
    diff = _rows(jobs.marketing_snapshot_diff(spark, root))
    assert all(r["change_type"] in ("added", "removed", "changed") for r in diff)
    assert all((r["changed_columns"] == []) == (r["change_type"] != "changed") for r in diff)
    keys = [(r["dt"], r["lead_id"]) for r in diff]
    assert len(keys) == len(set(keys))


def test_landing_counts_match_records(spark, root):
    inv = {r["source_file"]: r for r in _rows(jobs.landing_file_inventory(spark, root))}
    qual = {r["source_file"]: r for r in _rows(jobs.file_quality_summary(spark, root))}
    assert set(inv) == set(qual)
    for f, r in qual.items():
        assert r["records"] == r["corrupt"] + r["valid"] + r["quarantined"] + r["undecided"]
        assert r["records"] == inv[f]["records"]
    counts = {r["feed"]: r["rows"] for r in _rows(jobs.landing_row_counts(spark, root))}
    for feed in counts:
        assert counts[feed] == sum(r["records"] for r in inv.values() if r["feed"] == feed)


def test_sample_accounts_keeps_whole_accounts(spark, root):
    sample = jobs.sample_accounts(spark, root)
    accounts = {r[0] for r in sample.select("account_id").distinct().collect()}
    std = jobs.std_crm_contacts(spark, root)
    assert sample.count() == std.filter(F.col("account_id").isin(list(accounts) or [-1])).count()
