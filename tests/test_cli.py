"""The command-line jobs write the expected files."""

from __future__ import annotations

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _read(folder):
    return "".join(open(os.path.join(folder, f)).read() for f in sorted(os.listdir(folder))
                   if f.startswith("part-"))


def test_word_count_and_events_from_files(tmp_path):
    src = tmp_path / "in.txt"
    src.write_text("b a\tb\n\nA a\n")
    log = tmp_path / "log.xml"
    log.write_text("<Events><Event xmlns='n'><EventID>7</EventID></Event>\n<Event xmlns='n' a='1'>"
                   "<EventID>7</EventID></Event><Event xmlns='n'><EventID>8</EventID></Event>"
                   "<Event xmlns='n'>")
    env = dict(os.environ, PYTHONPATH=ROOT)
    run = lambda *a: subprocess.run([sys.executable, "-m", "tallyframe", *a, "--master", "local[2]",
                                     "--single-file"], env=env, check=True, capture_output=True,
                                    text=True, timeout=300)
    run("word-count", str(src), str(tmp_path / "wc"))
    assert _read(tmp_path / "wc") == "A\t1\na\t2\nb\t2\n"
    out = run("event-counts", "--start", "<Event xmlns=", "--end", "</Event>", str(log),
              str(tmp_path / "ev"))
    assert _read(tmp_path / "ev") == "7\t2\n8\t1\n"
    assert '"num_events": 3' in out.stdout and '"missing": 0' in out.stdout


def test_sales_and_index_from_files(tmp_path):
    ledger = tmp_path / "ledger.tsv"
    ledger.write_text("10/10/2014\tShop1\tDrinks\t1,5\n10/10/2014\tshop1\tdrinks\t2\n"
                      "oops\n10/10/2014\tShop2\tChips\tx\n")
    docs = tmp_path / "docs"
    docs.mkdir()
    (docs / "a.txt").write_text("The cat\ncat\n")
    (docs / "b.txt").write_text("hat\n")
    stop = tmp_path / "stop.txt"
    stop.write_text("the\n")
    env = dict(os.environ, PYTHONPATH=ROOT)
    run = lambda *a: subprocess.run([sys.executable, "-m", "tallyframe", *a, "--master", "local[2]",
                                     "--single-file"], env=env, check=True, capture_output=True,
                                    text=True, timeout=300)
    out = run("sales-totals", str(ledger), str(tmp_path / "st"))
    assert _read(tmp_path / "st") == "shop1\t{{drinks:3.5}}\n"
    assert '"bad_line": 1' in out.stdout and '"bad_amount": 1' in out.stdout
    out = run("inverted-index", "--stop-list", str(stop), str(docs), str(tmp_path / "ix"))
    assert _read(tmp_path / "ix") == "cat\t{{a.txt:2}}\nhat\t{{b.txt:1}}\n"
    assert '"counted": 3' in out.stdout and '"skipped": 1' in out.stdout
