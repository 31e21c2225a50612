"""Filter orders, conversation repairs and web archives against plain versions, with odd rows. All texts are made up for the tests."""

import hashlib
import heapq
import io
import itertools
import random
import re
import zipfile

from eventlens.llm import conversation_repair, filter_audit, web_archives
from eventlens.session import shared_dir, use_checkpoint_dir


def test_every_order_of_the_filters_matches_plain_counts(spark):
    use_checkpoint_dir(spark)
    r = random.Random(5)
    texts = [" ".join(r.choice(["some", "Words", "and", "more", "#tag", f"w{r.random()}"][:r.choice([1, 4, 6])]) for _ in range(r.choice([3, 150, 260])))
             for _ in range(40)]
    texts += [texts[0]] * 9 + [None, "", "\x0b", "A" * 9]
    rows = [(i, text, r.choice(["en", "de", None]), 0) for i, text in enumerate(texts)]
    labels = [(i, r.choice([0, 1, None]), r.choice([0, 1])) for i in range(0, len(texts), 2)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, filter INT")
    marks = spark.createDataFrame(labels, "doc_id BIGINT, quality INT, toxic INT")

    def failures(i, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {name for name, fails in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": re.search("[#$%&*|]", text), "E": text in [t or "" for t in texts[:i]]}.items() if fails}

    failed = {i: failures(i, text or "") for i, text, _, _ in rows}
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    found = {(x.part, x.filter_order, x.step): tuple(x)[3:] for x in filter_audit.audited_orders(docs, marks).collect()}
    expected, shapley = {}, {}
    for part in ("en", "de", ""):
        ids = {i for i, _, lang, _ in rows if (lang or "") == part}
        for order in itertools.permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order, 1):
                failing = {i for i in ids if name in failed[i]}
                gone = left & failing
                left -= failing
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
                expected[part, "".join(order), step] = (len(left), len(gone), len(failing - gone), sum(failed[i] == {name} for i in ids),
                                                        len(gone & good), len(gone & toxic))
    assert found == {key: (*counts, shapley[key[0], key[1][key[2] - 1]]) for key, counts in expected.items()}
    assert filter_audit.audited_orders(docs.limit(0), marks.limit(0)).count() == 0


def cheapest(roles, faults):
    """The cheapest edits by a search over single edits."""
    heap, done = [(0, "", 0, 0)], set()
    while True:
        cost, edits, i, state = heapq.heappop(heap)
        if i == len(roles) and state in (0, 3):
            return cost, edits
        if (i, state) in done:
            continue
        done.add((i, state))
        role, after = ("a", 3) if state == 2 else ("u", 2)
        heapq.heappush(heap, (cost + 3, edits + "I", i, after))
        if i < len(roles):
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, state))
            extra = 3 if faults[i] == "truncated" else 0
            if faults[i] not in ("blank", "duplicate"):
                heapq.heappush(heap, (cost + 3 + extra, edits + "R", i + 1, after))
                if roles[i] == role or (roles[i] == "s" and state == 0):
                    heapq.heappush(heap, (cost + extra, edits + "K", i + 1, 1 if roles[i] == "s" else after))


def test_repairs_match_a_plain_search(spark):
    use_checkpoint_dir(spark)
    r, rows = random.Random(7), []
    for conversation in range(150):
        for turn in range(r.choice([1, 2, 5, 9, 40 if conversation < 3 else 4])):
            rows.append((conversation, r.choice([turn, turn, turn + 1, None]), r.choice(["user", "assistant", "system", "tool", None]),
                         r.choice([f"Text {r.random()}.", "cut", "Yes!", " \n", "", None, "Is it so? \t"]), "x"))
    rows += [(None, 0, "user", "Hi.", "x"), rows[0], (900, 5, "", "No role.", "x")]
    talks = spark.createDataFrame(rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING, audit2 STRING")
    report = conversation_repair.repair_report(talks).checkpoint()
    repaired = {}
    for x in sorted(conversation_repair.repaired_turns(talks, report).collect(), key=lambda x: x.place):
        repaired.setdefault(x.conv_id, []).append((x.role, x.text, x.edit))
    found = {x.conv_id: x for x in report.collect()}
    assert set(found) == {row[0] for row in rows}
    for conversation, x in found.items():
        turns = sorted(((turn is not None, turn or 0, role or (" " if role is None else ""), " " if text is None else text)
                        for c, turn, role, text, _ in rows if c == conversation))
        faults = []
        for i, (_, _, role, text) in enumerate(turns):
            seen = text.rstrip(" \t\n\x0b\x0c\r")
            faults.append("blank" if not seen else "duplicate" if (role, text) in [t[2:] for t in turns[:i]] else None if seen[-1] in ".!?" else "truncated")
        numbers = {turn for known, turn, _, _ in turns if known}
        roles = [role[:1] for _, _, role, _ in turns]
        assert (x.blank, x.duplicate, x.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        assert x.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert x.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        assert (x.cost, x.audit) == cheapest(roles, faults)
        result = repaired.get(conversation, [])
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _, _ in result))
        stays = [turn for turn, edit in zip(turns, x.audit.replace("I", "")) if edit != "D"]
        assert [t[3] for t in stays] == [text for _, text, edit in result if edit != "I"]
        assert "".join(edit for _, _, edit in result) == x.audit.replace("D", "")
    assert conversation_repair.repair_report(talks.limit(0)).count() == 0


def test_archives_return_every_page(spark, monkeypatch):
    use_checkpoint_dir(spark)
    long = "<p>déjà vu</p>" * 9
    pages = [(1, "https://a.example/x y", long * 3000), (2, None, long), (5, "u", long), (3, "u\r\nX: y", long), (4, "u", None), (6, "u", ""), (7, "u", "short"),
             (8, "u", "short"), (9, "u", "\r\n\r\n" * 50)]
    table = spark.createDataFrame([(*page, "x") for page in pages], "page_id BIGINT, url STRING, html STRING, digest STRING")
    packages = web_archives.write_archives(table, shared_dir(spark, "archives"))
    records = {int(r.record_id.removeprefix(web_archives.ID)): r for r in web_archives.read_archives(packages).collect()}
    assert sorted(records) == sorted(p[0] for p in pages) and sum(p.records for p in packages.collect()) == len(pages)
    for page, url, html in pages:
        payload, r = (html or "").encode(), records[page]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", f"{web_archives.ID}2") if page in (3, 5) else ("response", None))
        assert r.payload == (None if page in (3, 5) else payload)
    assert records[1].url == "https://a.example/x%20y" and records[2].url is None and records[3].url == "u%0D%0AX:%20y"
    empty = web_archives.write_archives(table.limit(0), shared_dir(spark, "archives"))
    assert empty.count() == 0 and web_archives.read_archives(empty).count() == 0


def test_large_packages_have_directories_of_their_own_kind(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)  # as if the package were beyond 4 GB
    target, records = io.BytesIO(), [(i, web_archives.warc_record(i, "u", f"page {i}" * 99, "0", None, "2024-01-01")) for i in range(50)]
    rest = iter(records)
    first = web_archives.write_package(target, rest, "2024-01-01", limit=2000)
    assert 0 < first < 50 and len(list(rest)) == 50 - first
    assert b"PK\x06\x06" in target.getvalue()
    found = [lengths for _, lengths in web_archives.record_ranges(target)]
    assert sum(map(len, found)) == first
