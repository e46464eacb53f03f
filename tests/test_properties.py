"""Property checks on generated dirty input against plain-Python statements of the rules."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyframe.operators.aggregate import merge_maps, nest_to_map
from tallyframe.plans import sales, text

CHARS = st.sampled_from(list("ab AB9-\t\r\n\x0b\x0c,.é  "))
LINES = st.lists(st.text(CHARS, max_size=12), min_size=1, max_size=25)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def py_whitespace_tokens(line):
    return [t for t in re.split(r"[ \t\n\r\f]+", line) if t]


def py_java_split_tokens(line, upper=True, digits=True):
    """The token rule written out directly: units, deletion, case, String.split."""
    body = re.sub(r"(\r\n|\r|\n)\Z", "", line)
    out = []
    for unit in re.split(r"\r\n|\r|\n", body):
        keep = "a-zA-Z0-9 " if digits else "a-zA-Z "
        x = re.sub(f"[^{keep}]", "", unit)
        x = x.upper() if upper else x.lower()
        if x == "":
            out.append("")
        elif x.rstrip(" ") == "":
            continue
        else:
            out.extend(re.split(" +", x.rstrip(" ")))
    return out


@SETTINGS
@given(lines=LINES)
def test_tokens_match_the_rules(spark, lines):
    df = spark.createDataFrame([(l,) for l in lines], "line string").repartition(3)
    ws = Counter(t for l in lines for t in py_whitespace_tokens(l))
    assert {r["word"]: r["count"] for r in text.word_count(df).collect()} == ws
    alnum = Counter(t for l in lines for t in py_java_split_tokens(l))
    assert {r["word"]: r["count"] for r in text.word_count_alnum(df).collect()} == alnum
    alpha = Counter(t for l in lines for t in py_java_split_tokens(l, digits=False))
    assert {r["word"]: r["count"] for r in text.word_count_alpha(df).collect()} == alpha


FIELD = st.sampled_from(["", "Shop", "a b", " x", "NaN", "1,5", "2f", "-1e3", "inf", "1.2.3",
                         "0x1p2", "Infinity", " 7 ", "n/a", "10/10/2014"])
LEDGER = st.lists(st.lists(FIELD, min_size=0, max_size=6).map("\t".join), min_size=1, max_size=30)


def py_amount(text):
    t = text.replace(",", ".").strip("".join(chr(c) for c in range(0x21)))
    pattern = (r"[+-]?(NaN|Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[fFdD]?|"
               r"0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?\d+[fFdD]?)")
    if not re.fullmatch(pattern, t):
        return None
    if "x" in t.lower():
        return float.fromhex(t.rstrip("fFdD"))
    return float(t.rstrip("fFdD"))


@SETTINGS
@given(lines=LEDGER)
def test_ledger_verdicts_add_up(spark, lines):
    df = spark.createDataFrame([(l,) for l in lines], "line string").repartition(2)
    want = Counter()
    for l in lines:
        fields = l.rstrip("\t").split("\t")
        if len(fields) != 4:
            want["bad_line"] += 1
        elif py_amount(fields[3]) is None:
            want["bad_amount"] += 1
        else:
            want["valid"] += 1
    got = sales.sales_reject_counts(df).collect()[0].asDict()
    assert {k: v for k, v in got.items() if v} == dict(want)
    assert sum(got.values()) == len(lines)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from("pqr"), st.sampled_from("xyz"),
                               st.integers(1, 9)), min_size=1, max_size=40),
       cut=st.integers(0, 40))
def test_merging_partial_maps_equals_one_run(spark, rows, cut):
    df = spark.createDataFrame(rows, "k string, s string, v long")
    whole = {r["k"]: r["m"] for r in
             nest_to_map(df.groupBy("k", "s").agg({"v": "sum"}).withColumnRenamed("sum(v)", "v"),
                         "k", "s", "v", "m").collect()}
    parts = []
    for chunk in (rows[:cut], rows[cut:]):
        if chunk:
            part = spark.createDataFrame(chunk, "k string, s string, v long")
            parts.append(nest_to_map(part.groupBy("k", "s").agg({"v": "sum"})
                                     .withColumnRenamed("sum(v)", "v"), "k", "s", "v", "m"))
    merged = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    got = {r["k"]: r["m"] for r in merge_maps(merged, "k", "m").collect()}
    assert got == whole


PIECES = st.sampled_from(["<Event xmlns='n'>", "</Event>", "<EventID>7</EventID>", "<EventID>",
                          "</EventID>", "<!-- c -->", "x", "\n", "<Events>", "<?xml?>",
                          "<EventID a='1'>8</EventID>", " "])
BODIES = st.lists(st.lists(PIECES, max_size=14).map("".join), min_size=1, max_size=8)


def py_records(body, start="<Event xmlns=", end="</Event>"):
    out, i = [], body.find(start)
    while i >= 0:
        j = body.find(end, i + len(start))
        if j >= 0:
            out.append(body[i:j + len(end)])
        i = body.find(start, i + 1)
    return out


def py_element(record, name="EventID"):
    m = re.search(rf"<{name}(\s[^>]*)?(?<!/)>(.*?)</{name}>", record, re.S)
    return m.group(2) if m else None


@SETTINGS
@given(bodies=BODIES)
def test_framing_and_elements_match_the_rules(spark, bodies):
    from tallyframe.plans import events
    pages = spark.createDataFrame([("/l", i, b) for i, b in enumerate(bodies)],
                                  "log_path string, page_no long, body string")
    got = sorted((r["page_no"], r["record_no"], r["record"])
                 for r in events.frame_event_records(pages, keep=("log_path", "page_no")).collect())
    want = sorted((i, n + 1, rec) for i, b in enumerate(bodies) for n, rec in enumerate(py_records(b)))
    assert got == want
    values = Counter(py_element(rec) for _, _, rec in want)
    counts = {r["value"]: r["count"] for r in
              events.event_counts(events.frame_event_records(pages, keep=())).collect()}
    assert counts == {k: v for k, v in values.items() if k is not None}


USER_LINES = st.lists(st.lists(st.sampled_from(["", "null", "12", "-3", " 4", "x1", "ann", "b,c",
                                                "99999999999999999999"]),
                               max_size=4).map(",".join), min_size=1, max_size=20)


def py_user(line):
    fields = re.sub(r",+\Z", "", line).split(",")
    if len(fields) < 2:
        return "bad"
    first, name = fields[0], fields[1]
    if first in ("null", ""):
        uid = None
    elif re.fullmatch(r"[+-]?[0-9]+", first) and -2**63 <= int(first) < 2**63:
        uid = int(first)
    else:
        return "bad"
    return (uid, None if name == "null" else name)
